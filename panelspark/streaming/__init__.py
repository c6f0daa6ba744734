"""Structured Streaming jobs that keep the batch operators' results up to date as data arrives.

None of them uses a watermark, because bars and scores can arrive months late and must still be processed. Unbounded
state is kept in Parquet tables; Spark's state store holds only a small record per asset or pair.
"""
