"""Tests that a restore stores or rejects every row and that stored rows satisfy key constraints."""

import pytest

from lapledger import Inputs, Warehouse
from lapledger.plans import integrity
from lapledger.sources.inputs import INPUT_TABLES, SchemaMismatchError
from tests.support.compare import rows


def test_restore_accounts_for_all_rows_and_satisfies_constraints(
    spark, odd_dir, output_dir, inputs_of
):
    assert not integrity.restore_with_constraints(spark, odd_dir, output_dir).isEmpty()
    warehouse = Warehouse(spark, output_dir)
    for name in integrity.RESTORED:
        source_df = Inputs(spark, odd_dir).read(INPUT_TABLES[name])
        output_df = warehouse.read(name)
        if f"rejected_{name}" in warehouse.table_names():
            output_df = output_df.unionByName(
                warehouse.read(f"rejected_{name}").drop("reason")
            )
        assert rows(output_df) == rows(source_df)

    restored_tables = {
        name: warehouse.read(name).toArrow().to_pylist() for name in integrity.RESTORED
    }
    assert (
        rows(integrity.restore_with_constraints(spark, inputs_of(**restored_tables)))
        == []
    )


def test_restore_rejects_missing_columns_and_type_mismatches(
    spark, odd_dir, tmp_path, output_dir
):
    invalid_inputs = Inputs(spark, tmp_path / "damaged")
    for name in integrity.RESTORED:
        source_df = Inputs(spark, odd_dir).read(INPUT_TABLES[name])
        if name == "price_tiers":
            source_df = source_df.selectExpr(
                "id", "track_id", "double(base_price) AS base_price"
            )
        source_df.write.parquet(invalid_inputs.path(INPUT_TABLES[name]))

    with pytest.raises(
        SchemaMismatchError, match="tier_name is missing.*base_price is double"
    ):
        integrity.restore_with_constraints(spark, invalid_inputs.folder, output_dir)
    assert Warehouse(spark, output_dir).table_names() == []
