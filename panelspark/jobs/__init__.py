"""Jobs that read and write stores: the research stages and the incremental merges that keep their stores current."""
