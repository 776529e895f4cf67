"""Views from SQL files: later files read earlier ones, and a bad file changes nothing."""

from __future__ import annotations

import csv

import pytest

from starmart.plans.publish import publish_warehouse
from starmart.plans.view_files import ViewFileFailed, refresh_view_files
from starmart.plans.warehouse import load_warehouse
from starmart.session import new_run_path
from starmart.sources import fs


def test_views_from_files(spark, sf0001, tmp_path):
    warehouse = new_run_path(spark, "warehouse")
    assert publish_warehouse(spark, load_warehouse(spark, sf0001), warehouse)[0]
    first, second, third, late = (str(tmp_path / n) for n in ("first", "second", "third", "late"))
    exports = str(tmp_path / "exports")
    refresh = lambda folder: refresh_view_files(spark, warehouse, folder, exports)
    fs.write_text(spark, f"{first}/a_rated.sql", "SELECT facility_id, overall_rating FROM dim_facility WHERE overall_rating IS NOT NULL")
    fs.write_text(spark, f"{first}/b_ratings.sql", "SELECT overall_rating, count(*) AS facilities FROM a_rated GROUP BY overall_rating")
    made = {r.view_name: r.row_count for r in refresh(first).collect()}
    assert made == {n: spark.table(n).count() for n in ("a_rated", "b_ratings")} and made["b_ratings"] == 5
    exported = fs.list_names(spark, exports)

    fs.write_text(spark, f"{second}/a_rated.sql", "SELECT 1 AS one")
    fs.write_text(spark, f"{second}/broken.sql", "SELECT no_such_column FROM dim_facility")
    # Counting its rows succeeds; the column only fails when it is read.
    fs.write_text(spark, f"{late}/a_rated.sql", "SELECT facility_id, CAST(facility_name AS INT) AS n FROM dim_facility")
    for folder, name in ((second, "broken.sql"), (late, "a_rated.sql")):
        with pytest.raises(ViewFileFailed, match=name):
            refresh(folder)
        assert spark.table("a_rated").columns == ["facility_id", "overall_rating"] and spark.table("a_rated").count() == made["a_rated"]
        assert spark.catalog.tableExists("b_ratings") and fs.list_names(spark, exports) == exported

    fs.write_text(spark, f"{third}/a_rated.sql", "SELECT facility_id FROM dim_facility WHERE overall_rating = 5")
    refresh(third)
    assert not spark.catalog.tableExists("b_ratings")
    newest = max(fs.list_names(spark, exports))
    with open(f"{exports}/{newest}/a_rated.csv", newline="", encoding="utf-8") as lines:
        rows = list(csv.reader(lines))
    assert rows[0] == ["facility_id"] and rows[1:] == sorted(rows[1:]) and len(rows) == spark.table("a_rated").count() + 1
