"""Finding and removing the folders that no table of a warehouse uses any more.

Every write goes to a new version folder, and superseded ones stay until they are removed
here. Folders are marked by what the catalog's tables and views read; the others are unused.
Only folders that this very ``Warehouse`` object wrote are deleted; those of earlier runs are
listed for whoever looks after the storage. Stored tables that no view shows keep their
folders in use until they are forgotten, so that running queries can finish on them.
"""

from __future__ import annotations

import re

from vitrina.warehouse import Warehouse, _q

STORED = re.compile(r"__[0-9a-f]{10}$")
VERSION = re.compile(r"/([^/]+/v\d{8}T\d{6}-[0-9a-f]{8})(?=/|$)")


def _versions(paths: list[str]) -> set[str]:
    """The version folders, relative to the root, that paths lie in."""
    return {found[1] for p in paths if (found := VERSION.search(p))}


def forget_superseded(wh: Warehouse) -> list[str]:
    """Drop the catalog entries of stored tables that no view shows; their files stay.

    Call it when no running query reads them.
    """
    names = {r.tableName for r in wh.spark.sql(f"SHOW TABLES IN {_q(wh.database)}").collect()}
    shown = {wh.stored(v.viewName) for v in wh.spark.sql(f"SHOW VIEWS IN {_q(wh.database)}").collect()}
    old = sorted(n for n in names - shown if STORED.search(n))
    for name in old:
        wh.spark.sql(f"DROP TABLE {_q(wh.name(name))}")
    return old


def unused_folders(wh: Warehouse) -> list[str]:
    """Version folders under the warehouse's root that no table or view reads."""
    used: set[str] = set()
    for table in wh.spark.sql(f"SHOW TABLES IN {_q(wh.database)}").collect():
        described = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(wh.name(table.tableName))}").collect()
        used |= _versions([r[1] for r in described if r[0] == "Location"] + wh.table(table.tableName).inputFiles())
    jvm = wh.spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{wh.root}/*/v*")
    fs = pattern.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())
    present = _versions([s.getPath().toString() for s in fs.globStatus(pattern) or []])
    return sorted(f"{wh.root}/{folder}" for folder in present - used)


def remove_unused(wh: Warehouse) -> tuple[list[str], list[str]]:
    """Delete the unused folders that ``wh`` wrote itself; returns them, and those that stay."""
    unused = unused_folders(wh)
    own = [folder for folder in unused if folder in wh.written]
    jvm = wh.spark.sparkContext._jvm
    for folder in own:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return own, [folder for folder in unused if folder not in wh.written]
