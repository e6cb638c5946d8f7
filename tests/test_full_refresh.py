"""The daily refresh from a folder of CSV files and from a table of delivered files."""

import os
from collections import Counter

from building_analytics.operators import cleaning
from building_analytics.plans import full_refresh, jobs
from building_analytics.sources import csv_files, tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_folder_and_table_sources_agree(spark, sf01):
    files = jobs.source_files(spark, sf01)
    folder = tables.work_path(spark, "refresh_landing")
    os.makedirs(folder)
    for f in files.select("file_name", "content").collect():
        with open(os.path.join(folder, f["file_name"]), "wb") as fh:
            fh.write(bytes(f["content"]))
    from_folder = full_refresh.run(spark, folder, tables.work_path(spark, "refresh_a"), log_reports=False)
    from_table = full_refresh.run(spark, files, tables.work_path(spark, "refresh_b"))
    assert rows(from_folder["stored"]) == rows(from_table["stored"])
    assert from_folder["stored_rows"] == from_folder["published_rows"]
    raw = csv_files.scan_registry_files(files)
    assert rows(from_table["rejected"]) == rows(cleaning.rejected_rows(raw))
    assert from_table["raw_rows"] == from_table["clean_rows"] + from_table["rejected"].count()


def test_rerun_leaves_one_copy(spark, sf01):
    files = jobs.source_files(spark, sf01)
    target = tables.work_path(spark, "refresh_twice")
    first = full_refresh.run(spark, files, target, log_reports=False)
    second = full_refresh.run(spark, files, target, log_reports=False)
    assert rows(second["stored"]) == rows(first["stored"])
    assert second["stored_rows"] == first["published_rows"]
    assert len(tables.committed_versions(spark, target)) == 2
    assert tables.current_version(spark, target) == second["version"]
