"""Write landed-table rows back out as the CSV files they describe, for reader tests."""

from __future__ import annotations

import csv
import gzip
import io
import os

import duckdb


def _open(path: str):
    if path.endswith(".gz"):
        return io.TextIOWrapper(gzip.open(path, "wb"), encoding="utf-8", newline="")
    return open(path, "w", encoding="utf-8", newline="")


def local_path(target: str, source: str, keep_dirs: bool) -> str:
    if keep_dirs:
        return os.path.join(target, source.lstrip("/"))
    feed = "kev" if "/kev/" in source else "epss"
    return os.path.join(target, feed, os.path.basename(source))


def stage(tables_dir: str, target: str, only=None, keep_dirs: bool = False) -> dict[str, str]:
    """Recreate the catalog and score landing folders under ``target``.

    ``only`` limits the files written; ``keep_dirs`` keeps each file's original
    folders under ``target`` instead of one ``kev`` / ``epss`` folder. Returns a
    map from each written file's original path to its local path. Modification
    times are set from the manifests.
    """
    con = duckdb.connect()
    paths: dict[str, str] = {}
    cat_files = con.sql(f"SELECT source_file, header, epoch(modified_at) FROM '{tables_dir}/catalog_files.parquet'").fetchall()
    for source, header, mtime in cat_files:
        if only is not None and source not in only:
            continue
        local = local_path(target, source, keep_dirs)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        cols = ", ".join(f'"{h}"' for h in header)
        rows = con.execute(
            f"SELECT {cols} FROM '{tables_dir}/catalog_entries.parquet' WHERE _source_file = ?", [source]
        ).fetchall()
        with _open(local) as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            w.writerow(header)
            w.writerows(rows)
        os.utime(local, (mtime, mtime))
        paths[source] = local
    score_files = con.sql(f"SELECT source_file, epoch(modified_at) FROM '{tables_dir}/score_files.parquet'").fetchall()
    for source, mtime in score_files:
        if only is not None and source not in only:
            continue
        local = local_path(target, source, keep_dirs)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        heads = con.execute(
            f"SELECT DISTINCT line_no, line FROM '{tables_dir}/score_heads.parquet' WHERE source_file = ? ORDER BY line_no",
            [source],
        ).fetchall()
        rows = con.execute(
            f"SELECT cve, epss, percentile FROM '{tables_dir}/score_entries.parquet' WHERE _source_file = ?", [source]
        ).fetchall()
        with _open(local) as fh:
            for _, line in heads:
                fh.write(line + "\n")
            w = csv.writer(fh, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            w.writerows(rows)
        os.utime(local, (mtime, mtime))
        paths[source] = local
    return paths
