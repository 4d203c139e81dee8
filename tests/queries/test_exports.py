"""Check export queries against result files parsed with the standard library's CSV and JSON readers."""

import csv
import hashlib
import io
import json
import math
import posixpath
import re
from collections import Counter
from statistics import mean
from types import SimpleNamespace

from pixflock.queries import browsing, exports
from tests.helpers import assert_same_rows, group_rows


def run_files(folder, prefix, extension):
    for file in folder.table("result_files"):
        stem, suffix = posixpath.splitext(posixpath.basename(file.path).lower())
        kind, *run = stem.split("__")
        if (
            "/" in file.path
            and (kind, suffix, len(run)) == (prefix, extension, 2)
            and all(run)
        ):
            file.run = tuple(run)
            yield file


def parse_csv(content):
    header, *records = [
        line for line in csv.reader(io.StringIO(content, newline="")) if line
    ] or [[]]
    return header, records


def number(text):
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def clustering_files(folder):
    """Yield each clustering file with its ``header``, raw ``records`` and valid typed records (``kept``)."""
    for file in run_files(folder, "save_clustering", ".csv"):
        file.header, file.records = parse_csv(file.content)
        file.kept = []
        for record_no, values in enumerate(file.records, 1):
            fields = dict(reversed(list(zip(file.header, values))))
            x, y, z = (number(fields.get(axis, "")) for axis in "xyz")
            cluster = (
                int(fields["cluster"])
                if re.fullmatch(r"[+-]?\d+", fields.get("cluster", ""))
                else 2**31
            )
            if (
                len(values) == len(file.header)
                and None not in (x, y, z)
                and -(2**31) <= cluster < 2**31
            ):
                label = fields.get("label") or None
                image_path = fields.get("image_path") or None
                file.kept.append(
                    SimpleNamespace(
                        record_no=record_no,
                        values=(x, y, z, label, cluster, image_path),
                        cluster=cluster,
                    )
                )
        yield file


def metric_files(folder):
    """Yield each metric file that has at least one metric, with its parsed ``scores``."""
    for file in run_files(folder, "save_metric", ".csv"):
        header, records = parse_csv(file.content)
        columns = dict(
            reversed(
                list(
                    zip(
                        header,
                        zip(
                            *(
                                record
                                for record in records
                                if len(record) == len(header)
                            )
                        ),
                    )
                )
            )
        )
        file.scores = {
            name: number(values[0])
            for name, values in columns.items()
            if name not in ("Unnamed: 0", "descriptor", "feature", "model")
            and all(value == "" or number(value) is not None for value in values)
        }
        if file.scores:
            yield file


def sweep_files(folder):
    """Yield each valid sweep file with its ``curve`` of (k, score) pairs sorted by k."""
    for file in run_files(folder, "sweep_silhouette", ".json"):
        try:
            sweep = json.loads(file.content, parse_int=float)
        except ValueError:
            continue
        if isinstance(sweep, dict) and all(
            re.fullmatch("[1-9][0-9]{0,8}", k)
            and (score is None or isinstance(score, float) and math.isfinite(score))
            for k, score in sweep.items()
        ):
            file.curve = sorted((int(k), score) for k, score in sweep.items())
            yield file


def normalize_path(path):
    return posixpath.normpath(re.sub("/+", "/", path)) if path else None


def test_records_are_typed_and_numbered(folder):
    expected = [
        (file.path, row.record_no, *file.run, *row.values)
        for file in clustering_files(folder)
        for row in file.kept
    ]
    assert_same_rows(folder.run(exports.load_run_results), expected, 0)


def test_invalid_records_are_rejected(folder):
    expected = [
        (file.path, record_no, fields)
        for file in clustering_files(folder)
        if {"cluster", "x", "y", "z"} <= set(file.header)
        for record_no, fields in enumerate(file.records, 1)
        if all(row.record_no != record_no for row in file.kept)
    ]
    assert_same_rows(folder.run(exports.rejected_records), expected)


def test_validate_run_results(folder):
    expected = []
    for file in clustering_files(folder):
        missing_cols = [
            name for name in ("cluster", "x", "y", "z") if name not in file.header
        ]
        errors = {
            "missing_columns": missing_cols,
            "no_records": not file.records,
            "bad_records": len(file.kept) < len(file.records),
        }
        status = next((name for name, failed in errors.items() if failed), "ok")
        expected.append(
            (
                file.path,
                *file.run,
                status,
                missing_cols,
                "Unnamed: 0" in file.header,
                len(file.records),
                len(file.kept),
            )
        )
    assert_same_rows(folder.run(exports.validate_run_results), expected)


def test_gallery_pagination(folder):
    image_paths = {file.path for file in folder.table("image_files")}
    expected = []
    for file in clustering_files(folder):
        for cluster, members in group_rows(file.kept, "cluster").items():
            pages = [
                [row.values for row in members[offset : offset + 9]]
                for offset in range(0, len(members), 9)
            ]
            for page_no, page in enumerate(pages):
                captions = [
                    (values[3] or "") if "label" in file.header else "unknown"
                    for values in page
                ]
                n_missing = sum(
                    normalize_path(values[5]) not in image_paths for values in page
                )
                expected.append(
                    (
                        file.path,
                        *file.run,
                        cluster,
                        page_no,
                        len(members),
                        len(pages),
                        captions,
                        n_missing,
                    )
                )
    assert_same_rows(folder.run(exports.browse_run_results), expected)


def test_image_lookup(folder):
    sizes = {file.path: len(file.content) for file in folder.table("image_files")}
    members = {
        (
            row.feature,
            row.model,
            row.image_id,
            row.cluster,
            normalize_path(row.image_path),
        )
        for row in folder.table("assignments")
    }
    expected = [
        (*member, member[-1] in sizes, sizes.get(member[-1])) for member in members
    ]
    assert_same_rows(folder.run(browsing.attach_images), expected)


def test_bundle_runs_with_images(folder):
    digests = {
        file.path: hashlib.md5(file.content).hexdigest()
        for file in folder.table("image_files")
    }
    expected = []
    distinct_rows = {repr(row): row for row in folder.table("assignments")}.values()
    for row in distinct_rows:
        row.feature, row.model = row.feature.lower(), row.model.lower()
    for cluster_key, rows in group_rows(
        distinct_rows, "feature", "model", "cluster"
    ).items():
        members = sorted(
            (row.image_id, digests.get(normalize_path(row.image_path), ""))
            for row in rows
        )
        for offset in range(0, len(members), 9):
            ids, page_digests = map(list, zip(*members[offset : offset + 9]))
            expected.append(
                (
                    *cluster_key,
                    offset // 9,
                    len(members),
                    ids,
                    page_digests,
                    page_digests.count(""),
                )
            )
    assert_same_rows(folder.run(browsing.bundle_runs_with_images), expected)


def test_publishes_latest_export_with_valid_records(folder):
    expected = []
    for run, files in group_rows(
        [file for file in clustering_files(folder) if file.kept], "run"
    ).items():
        latest = max(files, key=lambda file: (file.modified_at, file.path))
        expected += [
            (*run, row.record_no, latest.path, latest.modified_at, *row.values)
            for row in latest.kept
        ]
    assert_same_rows(folder.run(exports.publish_latest_runs), expected, 0)


def test_metric_profiles(folder):
    expected = [
        (file.path, name, *file.run, value)
        for file in metric_files(folder)
        for name, value in file.scores.items()
    ]
    assert_same_rows(folder.run(exports.metric_profiles), expected, 0)


def test_sweep_curves(folder):
    expected = [
        (file.path, k, *file.run, position, score)
        for file in sweep_files(folder)
        for position, (k, score) in enumerate(file.curve, 1)
    ]
    assert_same_rows(folder.run(exports.sweep_curves), expected, 0)


def test_best_cluster_count(folder):
    expected = []
    for run, files in group_rows(sweep_files(folder), "run").items():
        curves = [
            {k: score for k, score in file.curve if score is not None} for file in files
        ]
        wins = Counter(max(curve, key=curve.get) for curve in curves if curve)
        k_values = sorted(set().union(*curves))
        for k in k_values:
            scores = [curve[k] for curve in curves if k in curve]
            expected.append(
                (
                    *run,
                    k,
                    len(scores),
                    wins[k],
                    mean(scores),
                    k == max(k_values, key=wins.__getitem__),
                )
            )
    assert_same_rows(folder.run(exports.best_cluster_count), expected)
