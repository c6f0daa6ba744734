import importlib.util

from panelspark.session import set_default_arrow_batch_size


def test_workers_cannot_import_tests_package(spark):
    def emit_row_if_tests_importable(batches):
        for batch in batches:
            yield batch[: importlib.util.find_spec("tests") is not None]

    assert (
        spark.range(0, 1, 1, 1)
        .mapInArrow(emit_row_if_tests_importable, "id bigint")
        .collect()
        == []
    )


def test_default_arrow_batch_size_does_not_override_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "1m")
    set_default_arrow_batch_size(spark)
    configured_size = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    set_default_arrow_batch_size(spark)
    assert (configured_size, spark.conf.get(config_key)) == ("1m", "4m")
