"""End-to-end CLI tests, from initial ingestion to reporting."""

import pytest

from stallbook.catalog import CLEANED, PRODUCT_DIM
from stallbook.cli import BLOCKED, OK, main
from stallbook.queries.registry import named_queries
from stallbook.sources.snapshot import read_table
from tests.support import write_feed_file, make_sale, values


@pytest.fixture
def tables(spark, tmp_path):
    return tmp_path / "tables"


def test_validate_reports_invalid_header_and_writes_nothing(landing, tables, capsys):
    write_feed_file(landing, "bad.csv", [make_sale()], header=["asin", "colour"])
    assert (
        main(["validate", f"--landing={landing}", f"--warehouse={tables}"]) == BLOCKED
    )
    assert "extra_names: colour" in capsys.readouterr().out
    assert not tables.exists()


def test_streamed_data_is_cleaned_and_compacted(
    spark, landing, tables, tmp_path, capsys
):
    write_feed_file(
        landing,
        "a.csv",
        [make_sale("A", brand="Norvik"), make_sale("B", brand="NORVIK Store")],
    )
    warehouse_arg = f"--warehouse={tables}"
    assert (
        main(
            [
                "stream",
                warehouse_arg,
                f"--landing={landing}",
                f"--progress={tmp_path / 'p'}",
            ]
        )
        == OK
    )
    main(["clean", warehouse_arg])
    products_df = read_table(spark, str(tables), PRODUCT_DIM)
    assert values(products_df, "brand", "data_type") == [("Norvik", CLEANED)] * 2

    capsys.readouterr()
    main(["compact", warehouse_arg])
    initial_path, cleaned_path = capsys.readouterr().out.split()
    assert (
        "product_dim/revision=1/" in initial_path
        and "product_dim/revision=2/" in cleaned_path
    )


def test_unpack_prints_arguments_accepted_by_validate(spark, awkward_snapshot, capsys):
    main(["unpack", f"--data={awkward_snapshot}"])
    assert main(["validate", *capsys.readouterr().out.split()]) == BLOCKED


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
