"""The command line finds every job that takes a session and a folder of tables."""

from clickpulse.__main__ import available, main


def test_every_folder_job_is_available():
    jobs = available()
    for name in ("top_products", "product_changelog", "stream_product_analytics", "serving_sql",
                 "ingest_product_records", "rollup_job", "decode_event_log"):
        assert name in jobs
    assert jobs["ingest_product_records"].__module__.endswith("streaming.jobs")


def test_list_prints_names(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == sorted(available())


def test_run_writes_parquet(spark, sf001):
    import os
    from clickpulse.session import job_dir
    out = os.path.join(job_dir(spark, "cli-test"), "top")
    main(["top_products", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "rank" and 0 < written.count() <= 10
