import shlex

import pytest

from gondola.cli import JOBS, main
from gondola.schemas import FACTS, PRICE
from tests.support import CATALOGUE_TEXT, collect_sorted, make_survey_csv

JULY_ARGS = "--first-day 2019-07-01 --last-day 2019-07-31"


@pytest.fixture
def gondola(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the captured stdout."""
    (tmp_path / "catalogue.csv").write_text(CATALOGUE_TEXT, encoding="utf-8")

    def run_cli(command: str) -> str:
        main(shlex.split(command.replace("@", str(tmp_path))))
        return capsys.readouterr().out

    return run_cli


def test_tables_can_be_loaded_individually(gondola, warehouse, tmp_path):
    (tmp_path / "prices.csv").write_text(make_survey_csv({}), encoding="utf-8")
    gondola("stage @/warehouse --prices @/prices.csv --catalogue @/catalogue.csv")
    gondola(f"calendar @/warehouse {JULY_ARGS}")
    for job in JOBS:
        if job.startswith("load-"):
            gondola(f"run @/warehouse {job}")
    assert [row[:6] for row in collect_sorted(warehouse.read(FACTS))] == [(1,) * 6]


def test_dashboard_and_sql_commands(gondola, spark, odd_warehouse, tmp_path):
    gondola(
        "market @/warehouse --category Desconhecido --without-neighbourhood 43 1 --output @/market"
    )
    neighbourhoods_df = spark.read.parquet(str(tmp_path / "market" / "neighbourhoods"))
    assert collect_sorted(neighbourhoods_df, "cd_bairro", "ds_categoria") == [
        (-3, "Desconhecido"),
        (2, "Desconhecido"),
    ]
    assert "-2.00" in gondola("product @/warehouse 'Broa Tavolim' --lowest")
    assert "1500" in gondola("sql @/warehouse 'SELECT count(*) FROM stg_pesquisa'")


def test_stream_processes_available_files_and_exits(gondola, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "prices.csv").write_text(
        make_survey_csv({"preco_pesquisado": "2"}), encoding="utf-8"
    )
    gondola(
        f"stream @/warehouse --inbox @/inbox --catalogue @/catalogue.csv {JULY_ARGS}"
    )
    assert collect_sorted(warehouse.read(FACTS), PRICE) == [(2,)]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query @/nowhere check_not_null", "no table at"),
        (
            "stage @/warehouse --prices @/nowhere --catalogue @/catalogue.csv",
            "does not exist",
        ),
        ("run @/warehouse to-database", "spark.gondola.jdbc.url"),
    ],
)
def test_user_errors_exit_with_message(gondola, line, message):
    with pytest.raises(SystemExit, match=message):
        gondola(line)


def test_every_listed_query_has_description(gondola):
    lines = gondola("list").splitlines()
    assert lines and all(": " in line and line.endswith(".") for line in lines)
