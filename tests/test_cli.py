import shutil
from pathlib import Path

import pytest

from holdback import DEFAULTS, Ledger, Settings
from holdback.catalog import BATCH_JOBS, STEPS, STREAM_JOBS
from holdback.cli import main
from holdback.errors import SettingsError
from holdback.maintenance.detail_store import create_multi_period_store
from holdback.session import RECOMMENDED_CONFIG, session_options
from holdback.sinks.datasets import is_complete, report_folder
from holdback.statements import load_statement
from tests.compare import assert_matches_sql

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


@pytest.fixture
def common(tangled, tmp_path):
    return [
        "--settings",
        str(EXAMPLE_SETTINGS_PATH),
        "--ledger",
        tangled,
        "--output",
        str(tmp_path),
    ]


@pytest.fixture(autouse=True)
def own_session_options(spark):
    """Keep the config that the CLI sets on the shared session from leaking into other tests."""
    timezone_key = "spark.sql.session.timeZone"
    with session_options(spark, {timezone_key: RECOMMENDED_CONFIG[timezone_key]}):
        yield


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(
        [*BATCH_JOBS, *STREAM_JOBS, *STEPS]
    )


def test_run_writes_result_unless_job_writes_its_own_output(
    spark, tangled, tmp_path, common
):
    assert main(["run", "late_postings", *common]) == 0
    stored_df = spark.read.parquet(
        report_folder(str(tmp_path), "late_postings", 202501)
    )
    assert_matches_sql(stored_df, tangled, load_statement("late_postings"))
    assert main(["run", "monthly_close", "--period", "202412", *common]) == 0
    assert is_complete(spark, str(tmp_path), "summary", 202412)
    assert main(["step", "join_parties", *common]) == 0
    assert is_complete(spark, str(tmp_path), "join_parties", 202501)


def test_deliver_is_idempotent(spark, tangled, tmp_path, common):
    for _ in range(2):
        assert (
            main(
                ["deliver", "first", "--lines", f"{tangled}/movements.parquet", *common]
            )
            == 0
        )
    store = create_multi_period_store(Ledger(spark, tangled), DEFAULTS, str(tmp_path))
    assert_matches_sql(store.read(), tangled, load_statement("detail_all_periods"))


def test_stream_processes_available_files(tangled, tmp_path, common, capsys):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{tangled}/balances.parquet", tmp_path / "in")
    assert main(["stream", "live_summary", "--watch", f"{tmp_path}/in", *common]) == 0
    assert "900000001" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(tmp_path, common, capsys):
    assert main(["run", "company_summary", *common, "--ledger", str(tmp_path)]) == 1
    assert "table balances is missing" in capsys.readouterr().err


def test_example_settings_file_matches_defaults():
    assert Settings.from_toml(str(EXAMPLE_SETTINGS_PATH)) == DEFAULTS


def test_custom_settings_do_not_inherit_example_companies():
    settings = Settings(
        filer_tax_id="1", period=202601, period_range=(202601, 202612), tax_year=2025
    )
    assert (
        settings.summary_excluded == settings.detail_excluded == settings.merges == ()
    )
    with pytest.raises(SettingsError, match="payables_company"):
        settings.require_payables_company()


@pytest.mark.parametrize(
    "right, wrong",
    [
        ("period =", "periodd ="),
        ("tax_year = 2024", ""),
        ("202501", "2025"),
        ("[202401, 202502]", "[202502, 202401]"),
        ('"900000001"', "900000001"),
    ],
)
def test_rejects_invalid_settings(tmp_path, right, wrong):
    path = tmp_path / "settings.toml"
    path.write_text(EXAMPLE_SETTINGS_PATH.read_text().replace(right, wrong))
    with pytest.raises(SettingsError):
        Settings.from_toml(str(path))


def test_warns_on_fallback_to_example_settings(spark, tangled):
    with pytest.warns(UserWarning, match="example settings"):
        BATCH_JOBS["company_summary"](spark, tangled)


def test_package_applies_filer_period_and_format_options(spark, tmp_path, common):
    package_args = [
        "--filer",
        "900000002",
        "--from",
        "202412",
        "--period",
        "202501",
        "--formats",
        "parquet",
    ]
    assert main(["package", *package_args, *common]) == 0
    contents = spark.read.parquet(f"{tmp_path}/package/contents").collect()
    assert {(row.format, row.report, row.company_id) for row in contents} == {
        ("parquet", "detail", 105),
        ("parquet", "summary", 109),
    }
