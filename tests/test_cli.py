from foliospark.cli import main
from foliospark.queries import all_queries
from tests.expected import values
from tests.samples import investor, make_purchase, scheme, write_inputs


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == all_queries().keys()


def test_query_and_stream_commands_write_output(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in", purchases=[make_purchase(1), make_purchase(1)]
    )
    main(["query", "silver_purchases", inputs, "--output", str(tmp_path / "clean")])
    assert values(spark.read.parquet(str(tmp_path / "clean")), "transaction_id") == [1]

    spark.read.parquet(f"{inputs}/purchases.parquet").write.parquet(
        f"{tmp_path}/inbox/purchases"
    )
    main(["stream", "bronze_purchases", f"{tmp_path}/inbox", f"{tmp_path}/lake"])
    bronze_df = spark.read.parquet(
        f"{tmp_path}/lake/streams/bronze_purchases/purchases"
    )
    assert values(bronze_df, "transaction_id") == [1, 1]


def test_commands_handle_empty_feeds(spark, tmp_path, caplog, capsys):
    # The questions are synthetic test data.
    texts = [
        "report for Asha",
        "top funds",
        "total trail",
        "good morning",
        "overall report for us",
    ]
    question_rows = [{"question_id": i, "text": text} for i, text in enumerate(texts)]
    inputs = write_inputs(tmp_path / "in", questions=question_rows)
    root = str(tmp_path / "lake")

    main(["refresh", inputs, root, "--run-date", "2026-08-01"])
    assert "empty warehouse tables: dim_client" in caplog.text
    assert values(spark.read.parquet(f"{root}/mart/executive")) == [
        (*[0] * 8, "2026-08-01")
    ]
    main(["check", root])
    assert "incomplete" in capsys.readouterr().out

    for publication in ("dashboards", "json", "manifest", "index"):
        main(["publish", publication, root])
    main(["answer", inputs, root])
    main(["report", inputs, root])
    assert spark.read.parquet(f"{root}/answers").filter("answer <> ''").count() == len(
        texts
    )
    assert (tmp_path / "lake" / "reports" / "executive_executive_report.html").exists()

    main(["ask", root, "how many funds"])
    assert "> how many funds\nThe scheme count is 0." in capsys.readouterr().out


def test_nav_date_outside_calendar_warns_and_extended_calendar_populates_marts(
    spark, tmp_path, caplog
):
    inputs = write_inputs(
        tmp_path / "in",
        investors=[investor(1, "Fund Agent")],
        folios=[(1, 1)],
        schemes=[scheme(1)],
        nav_history=[(1, "2027-01-04", 12)],
        purchases=[make_purchase(1, day="2027-01-04")],
    )
    root = str(tmp_path / "lake")
    main(["refresh", inputs, root])
    assert "2027-01-04, is outside the calendar" in caplog.text
    assert spark.read.parquet(f"{root}/mart/client").isEmpty()

    main(["refresh", inputs, root, "--calendar", "2023-01-01", "2027-12-31"])
    assert values(spark.read.parquet(f"{root}/mart/client"), "current_value") == [12]
    main(["page", root, "client", "1"])
    assert (
        "Fund Agent"
        in (tmp_path / "lake" / "reports" / "client_1_report.html").read_text()
    )
