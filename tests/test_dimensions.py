"""The dimension document as four typed tables."""

import json
import os

import pytest

from ledgerlens import schemas
from ledgerlens.jobs.dimensions import load_dimension_tables
from ledgerlens.sources.dimensions import DIMENSIONS, read_dimension_tables, read_dimensions

# Made-up elements for the tests.
DOCUMENT = {
    "districts": [{"code": 2601, "name": " Bo'ston ", "pop": 1000, "area": 1, "density": 7, "gdp_share": 5.5, "lat": 41.25, "lng": 69.0},
                  {"code": 5026, "name": "Maxsus", "pop": None, "mayor": "not declared"}, None],
    "sectors": [],
    "tax_codes": [{"code": 46, "name": "T", "share": 1.5, "rate": "12%"}],
    "regimes": [{"id": 1, "name": "Umumiy", "limit": "1 mlrd", "share": 3}],
    "year": 2026, "generated": {"by": "test"},
}


def write(folder, document):
    path = os.path.join(folder, "document.json")
    with open(path, "w", encoding="utf-8") as file:
        file.write(document if isinstance(document, str) else json.dumps(document, indent=2))
    return path


def test_all_attributes_and_declared_types(spark, scratch_dir):
    loaded = load_dimension_tables(spark, write(scratch_dir, DOCUMENT), scratch_dir)
    for name, schema in (("districts", schemas.DISTRICTS), ("sectors", schemas.SECTORS), ("tax_codes", schemas.TAX_CODES),
                         ("regimes", schemas.REGIMES)):
        assert spark.read.parquet(f"{scratch_dir}/{name}.parquet").schema == schema
    rows = {(r.dimension, r.id): r for r in loaded.collect()}
    assert set(rows) == {("districts", 2601), ("districts", 5026), ("tax_codes", 46), ("regimes", 1)}
    city = rows["districts", 2601]
    assert (city.name, city["pop"], city.area, city.density, city.gdp_share, city.lat, city.lng) == (" Bo'ston ", 1000, 1.0, 7, 5.5, 41.25, 69.0)
    assert city.share is None and rows["districts", 5026]["pop"] is None
    assert (rows["tax_codes", 46].rate, rows["regimes", 1].limit, rows["regimes", 1].share) == ("12%", "1 mlrd", 3.0)


def test_empty_and_missing_parts_give_empty_tables(spark, scratch_dir):
    for document in ({}, {name: [] for name in DIMENSIONS}, {name: None for name in DIMENSIONS}):
        assert read_dimensions(spark, write(scratch_dir, document)).count() == 0
    missing = read_dimension_tables(spark, scratch_dir + "/nowhere.json")
    assert [t.count() for t in missing.values()] == [0, 0, 0, 0]
    assert missing["districts"].schema == schemas.DISTRICTS


@pytest.mark.parametrize("document", ["{ not json", json.dumps({"sectors": [{"id": "not a number", "name": "x"}]})])
def test_unreadable_document_fails(spark, scratch_dir, document):
    with pytest.raises(Exception):
        read_dimensions(spark, write(scratch_dir, document)).collect()
