"""Tests for the SKU catalog, its JSON file and SKU classification."""

import json
from collections import ChainMap
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_tuples
from tillworks.folders import Location
from tillworks.plans.catalog import labels, skus


def test_publishes_single_json_object_with_latest_product_per_sku(folder, warehouse):
    products = [(9, "A"), (2, "A"), (3, 'a "1"'), (4, "0012"), (5, ""), (6, None)]
    folder.add("product_docs", *({"id": id, "sku": sku} for id, sku in products))
    (file,) = Path(warehouse.execute(skus.publish_catalog, folder.landing)).glob(
        "*.txt"
    )

    assert json.loads(file.read_text()) == {"0012": 4, "A": 2, 'a "1"': 3}
    assert collect_sorted_tuples(warehouse.rejects(skus.SKU_CATALOG), "id") == [
        (5,),
        (6,),
    ]


@pytest.mark.parametrize(("size", "files"), [(0, 1), (200_001, 1), (100, 4)])
def test_writes_requested_number_of_files_for_any_catalog_size(
    spark, tmp_path, size, files
):
    catalog_df = spark.range(size).selectExpr(
        "concat('{SKU},\\n', id) AS sku", "id AS product_id"
    )
    skus.write_catalog_file(catalog_df, str(tmp_path / "catalog"), files)
    objects = [
        json.loads(file.read_text()) for file in (tmp_path / "catalog").glob("*.txt")
    ]
    assert len(objects) == files and dict(ChainMap(*objects)) == {
        f"{{SKU}},\n{id}": id for id in range(size)
    }
    assert_same_rows(
        skus.read_catalog_file(spark, str(tmp_path / "catalog")).toArrow(),
        catalog_df.toArrow(),
    )


def test_single_file_is_written_in_parallel_and_concatenated_in_order(
    spark, tmp_path, monkeypatch, as_if_large
):
    part_sizes = []
    original_concatenate = Location.concatenate

    def measure_and_concatenate(target: Location, name: str, parts) -> None:
        parts = list(parts)
        part_sizes.extend(part.size() for part in parts)
        original_concatenate(target, name, parts)

    monkeypatch.setattr(Location, "concatenate", measure_and_concatenate)
    catalog_df = spark.range(20_000).selectExpr(
        "concat('é', id) AS sku", "id AS product_id"
    )
    skus.write_catalog_file(catalog_df, str(tmp_path / "catalog"))
    (file,) = (tmp_path / "catalog").glob("*.txt")

    assert list(json.loads(file.read_bytes()).items()) == sorted(
        (f"é{id}", id) for id in range(20_000)
    )
    assert max(part_sizes) < file.stat().st_size / 3
    with pytest.raises(FileExistsError):
        skus.write_catalog_file(catalog_df, str(tmp_path / "catalog"))


@pytest.mark.parametrize("indent", [None, 4])
def test_reads_externally_written_catalog(spark, tmp_path, indent):
    (tmp_path / "catalog.json").write_text(json.dumps({"A": 1, "B": 2}, indent=indent))
    assert collect_sorted_tuples(skus.read_catalog_file(spark, str(tmp_path))) == [
        ("A", 1),
        ("B", 2),
    ]


def test_classifies_sku_by_lowest_numbered_matching_rule(spark):
    rules = [
        (4, "family", "F12", "F-"),
        (3, "family", "P28", "X2"),
        (5, "family", "S", "TRY"),
        (1, "pack_size", "2", "X2"),
        (2, "discount", "Discount", "-BUMP"),
    ]
    catalog_df = create_df(
        spark,
        "sku string, product_id bigint",
        [("F-X2", 1), ("F-BUMP", 2), ("f-try", 3), ("0012", 4)],
    )
    classified_df = labels.classify_skus(
        catalog_df, create_df(spark, "sku_rules", rules)
    )
    assert collect_sorted_tuples(
        classified_df, "product_id", "family", "pack_size", "discounted", "base_product"
    ) == [
        (1, "P28", 2, False, "Probiotica"),
        (2, "F12", None, True, "Frisdrank Mix"),
        (3, None, None, False, "Starter"),
        (4, None, None, False, "unknown"),
    ]
