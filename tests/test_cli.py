from tests.builders import RUN_DATE, column_by_key, cve, create_table_df, minimal_feeds
from vulnsift.cli import main


def test_daily_command_forwards_options(spark, land, warehouse):
    path_args = [
        "--input",
        land(**minimal_feeds()).folder,
        "--output",
        warehouse.location,
    ]
    assert (
        main(
            [
                "daily",
                *path_args,
                "--run-date",
                "2025-03-07",
                "--epss-threshold",
                "0.95",
                "--wide",
            ],
            spark,
        )
        == 0
    )
    assert (
        column_by_key(
            warehouse.wide_reports.read(RUN_DATE), "CVE_ID", "Sum_of_Flagging_Sources"
        )[cve(1)]
        == 9
    )


def test_query_command_prints_rows_or_exits_nonzero(spark, land, capsys):
    args = [
        "query",
        "epss_load",
        "--input",
        land(**minimal_feeds()).folder,
        "--run-date",
    ]
    assert main([*args, "2025-03-06"], spark) == 0
    assert cve(1) in capsys.readouterr().out
    assert main([*args, "2025-03-09"], spark) == 1


def test_stream_command_processes_backlog_and_exports_table(spark, tmp_path):
    create_table_df(spark, "nvd_entries", minimal_feeds()["nvd_entries"]).write.parquet(
        f"{tmp_path}/nvd_entries.parquet"
    )
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/live",
        "--export",
        f"{tmp_path}/copy",
    ]
    assert main(["stream", "nvd-table", *path_args], spark) == 0
    assert column_by_key(
        spark.read.parquet(f"{tmp_path}/copy"), "NVD_CVE_ID", "entry_id"
    ) == {cve(1): 1, cve(2): 3}
