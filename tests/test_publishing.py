import pytest
from gondola.publishing.declared import (
    DECLARED_TABLES,
    drop_declared_tables,
    load_declared_tables,
)
from gondola.publishing.extracts import WIDE_SNAPSHOT, refresh_snapshot
from gondola.sources.database import Database
from tests.support import collect_sorted


def test_refresh_overwrites_snapshot(odd_warehouse):
    row_count = refresh_snapshot(odd_warehouse).count()
    refresh_snapshot(odd_warehouse)
    assert odd_warehouse.read(WIDE_SNAPSHOT).count() == row_count > 0


def test_declared_tables_can_be_reloaded_and_recreated(spark, odd_warehouse):
    def count_stored_rows():
        return {
            name: spark.table(f"design_test.{name}").count() for name in DECLARED_TABLES
        }

    load_counts = load_declared_tables(odd_warehouse, "design_test").collect()
    accepted_counts = {row.table_name: row.accepted_rows for row in load_counts}
    assert count_stored_rows() == accepted_counts
    assert ("ds_bairro", "varchar(20)") in collect_sorted(
        spark.sql("DESCRIBE design_test.d_bairro"), "col_name", "data_type"
    )
    rejected_df = (
        odd_warehouse.quarantine("design_test/d_embalagem")
        .read()
        .select("sk_embalagem", "broken")
    )
    assert dict(rejected_df.collect()) == {
        2: ["ds_embalagem not null"],
        3: ["ds_embalagem not null"],
        4: ["ds_embalagem_sigla at most 3 characters"],
    }

    assert load_declared_tables(odd_warehouse, "design_test").collect() == load_counts
    assert count_stored_rows() == accepted_counts
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            "INSERT INTO design_test.d_bairro VALUES (9, 9, repeat('A', 21), 'X')"
        )
    drop_declared_tables(spark, "design_test")
    assert not spark.catalog.tableExists("design_test.f_pesquisa")
    load_declared_tables(odd_warehouse, "design_test")
    assert count_stored_rows() == accepted_counts


def test_jdbc_settings_are_read_from_config_and_repr_hides_password(spark, configure):
    assert Database.from_settings(spark) is None
    # The JDBC URL and password are dummy values; no connection is opened.
    configure("spark.gondola.jdbc.url", "jdbc:postgresql://db.example/prices")
    configure("spark.gondola.jdbc.password", "made-up")
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:postgresql://db.example/prices",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
