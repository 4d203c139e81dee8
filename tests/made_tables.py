"""Generate a small test dataset of edge-case rows. All data, including the corrupt files, is synthetic."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixflock.sources.tables import SCHEMAS
from tests.picture_files import bmp, make_exif, jpeg, png, encode_with_jdk

LABELS = ["Pear", "pear", ' 9" pie, hot+ ', "crème \U0001f35e", "Ａ"]
START = datetime(2025, 3, 1, tzinfo=UTC)


def write_edge_case_tables(spark, output_dir):
    rng = np.random.default_rng(7)
    files = _make_image_files(spark, rng)
    tables = {
        "image_files": files,
        "photos": _make_photos(rng),
        "keypoints": _make_keypoints(rng),
        "descriptors": _make_vectors(rng, 384),
        "vectors": [
            (key, label, ["train", "train", "test", None, "Train"][key % 5], v)
            for key, label, v in _make_vectors(rng, 32)
        ],
        "embeddings": [
            (key, vector, label and len(label))
            for key, label, vector in _make_vectors(rng, 64)
            if label != ""
        ],
        "vector_changes": _changes(rng),
        "assignments": _make_assignments(rng, [path for path, _, _ in files]),
        "result_files": _make_result_files(),
    }
    return _write(output_dir, tables | _make_models(rng))


def write_empty_tables(output_dir):
    return _write(
        output_dir, dict.fromkeys(SCHEMAS, []) | _make_models(np.random.default_rng(7))
    )


def _write(output_dir, tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=50)
    return output_dir


def _make_image(rng, class_id, height=None, width=None):
    """Generate a noisy striped image whose brightness, colour and stripe spacing depend on ``class_id``."""
    rows, columns = np.mgrid[
        : height or rng.integers(12, 40), : width or rng.integers(12, 40)
    ]
    stripes = (
        50 * np.sin((columns if class_id % 2 else rows) / (1 + class_id))[..., None]
    )
    color = 40 + 35 * class_id + np.roll([30, 0, -30], class_id)
    return (
        (color + stripes + rng.normal(0, 9, (*rows.shape, 3)))
        .clip(0, 255)
        .astype(np.uint8)
    )


def _make_image_files(spark, rng):
    files = {}
    for i in range(30):
        image = _make_image(rng, i % 5)
        exif = make_exif(i % 10, "<>"[i // 3 % 2])
        content = (
            jpeg(spark, image, exif)
            if i % 4 == 0
            else bmp(image) if i % 7 == 0 else png(image, exif)
        )
        files[f"{LABELS[i % 5]}/{i}{['.png', '.JPG', ''][i % 3]}"] = content
    image = _make_image(rng, 1)
    files |= {
        "pear/gray.png": png(image[..., 0]),
        "pear/gray and alpha.png": png(image[..., :2]),
        "pear/alpha.png": png(np.dstack([image, image[..., 1]])),
        "pear/palette.png": png(
            image[..., 0] // 16, palette=rng.integers(0, 256, (16, 3))
        ),
        "pear/dot.png": png(image[:1, :1]),
        "Pear/_copy one.png": png(image),
        "Pear/.copy two.png": png(image),
        "Pear/cut.png": png(image)[:-40],
        "Pear/no end.png": png(image)[:-12],
        "Pear/cut.jpg": jpeg(spark, image)[:-30],
        "Pear/no end.jpg": jpeg(spark, image)[:-2],
        "Pear/cut.bmp": bmp(image)[:-50],
        "Pear/no padding.bmp": bmp(image[:, :9])[:-1],
        "Pear/other format.png": encode_with_jdk(spark, image, "gif"),
        "only junk/notes.txt": b"BMW parts list",
        "only junk/empty.png": b"",
        "stray.png": png(image),
        "pear/old/deep.png": png(image),
        "/rooted.png": png(image),
        "pear/": b"",
    }
    return [
        (path, START + timedelta(hours=7 * i % 50), content)
        for i, (path, content) in enumerate(files.items())
    ]


def _make_photos(rng):
    images = [_make_image(rng, i % 5) for i in range(24)]
    images += [images[0]] * 12
    images += [
        np.full((9, 5, 3), 128, np.uint8),
        _make_image(rng, 1, 7, 1),
        _make_image(rng, 2, 1, 1),
    ]
    images += [
        _make_image(rng, 3, 128, 128),
        _make_image(rng, 4, 301, 250),
        _make_image(rng, 0, 2, 300),
    ]
    labels = [*LABELS, None, ""]
    rows = [
        (
            3 * i - 9,
            f"p/{i}" if i % 4 else None,
            labels[i % 7],
            *image.shape,
            image.tobytes(),
        )
        for i, image in enumerate(images)
    ]
    invalid_images = [
        (2, 2, 1, bytes(4)),
        (2, 2, 4, bytes(16)),
        (0, 2, 3, b""),
        (-2, -2, 3, bytes(12)),
        (2, 2, 3, bytes(11)),
        (2, 2, 3, bytes(13)),
        (2**31 - 1, 2**31 - 1, 3, bytes(3)),
        (None, 2, 3, bytes(12)),
        (2, 2, None, bytes(12)),
        (2, 2, 3, None),
    ]
    return rows + [
        (1000 + i, "p/unsound", "unsound", *values)
        for i, values in enumerate(invalid_images)
    ]


def _make_invalid_vectors(width):
    ones = [1.0] * (width - 1)
    return [
        None,
        [],
        ones,
        [*ones, 1.0, 1.0],
        [*ones, None],
        [*ones, math.nan],
        [*ones, math.inf],
        [-math.inf, *ones],
    ]


def _make_keypoints(rng):
    """Generate skewed keypoints (a third in one photo), with some orphans and duplicate rows and descriptors."""
    descriptors = (
        rng.integers(0, 200, (40, 128))[rng.integers(0, 40, 300)]
        + rng.integers(0, 50, (300, 128))
    ).tolist()
    descriptors += [descriptors[0], [0.0] * 128, *_make_invalid_vectors(128)]
    rows = [
        (0 if i % 3 == 0 else [3, 6, 9, 1000, 77777][i % 5], i, values)
        for i, values in enumerate(descriptors)
    ]
    return rows + rows[:20]


def _make_class_centers(width):
    return np.random.default_rng(width).standard_normal(
        (len(LABELS), width)
    ) / math.sqrt(width)


def _make_vectors(rng, width):
    """Generate (id, label, vector) rows from overlapping classes; about a third are duplicates of one vector."""
    class_ids = rng.integers(0, len(LABELS), 60)
    matrix = _make_class_centers(width)[class_ids] + 0.5 * rng.standard_normal(
        (60, width)
    ) / math.sqrt(width)
    matrix[:, 1] = 0
    samples = [
        (LABELS[class_id], row.tolist()) for class_id, row in zip(class_ids, matrix)
    ]
    samples += [(None, samples[5][1])] * 30 + [
        ("", samples[9][1]),
        (None, [0.0] * width),
        ("pear", [-0.0] * width),
    ]
    samples += [("unusable", vector) for vector in _make_invalid_vectors(width)]
    ids = rng.permutation(len(samples)).tolist()
    return [(key if key % 9 else -key * 2**40, *row) for key, row in zip(ids, samples)]


def _changes(rng):
    rows = []
    for i in range(240):
        class_id = int(rng.integers(0, len(LABELS)))
        is_deleted = i % 7 == 0
        vector = (
            _make_class_centers(32)[class_id] + 0.08 * rng.standard_normal(32)
        ).tolist()
        vector = _make_invalid_vectors(32)[i // 11 % 8] if i % 11 == 0 else vector
        changed_at = START + timedelta(
            hours=int(rng.integers(0, 20)) * 6, microseconds=-(i % 2)
        )
        label = (
            None
            if is_deleted or i % 13 == 0 or changed_at.day == 3
            else LABELS[class_id]
        )
        image_id = 1 if i % 3 == 0 else int(rng.integers(0, 130))
        rows.append(
            (
                i,
                image_id,
                is_deleted,
                label,
                None if is_deleted else vector,
                changed_at,
                START + timedelta(hours=i),
            )
        )
    return rows + rows[::5]


def _make_assignments(rng, paths):
    paths = [
        *paths[:9],
        None,
        "",
        ".",
        "./pear//dot.png/",
        "x/../pear/dot.png",
        "/pear/dot.png",
        "//a/../..",
        "../../a/..",
    ]
    paths += [
        "PEAR/DOT.PNG",
        "pear\\dot.png",
        ' a,"b"\\\n\r\nc\r ',
        "a/..",
        "..a/...",
        "\\",
    ]
    labels = [*LABELS, None, ""]
    clusterings = {
        ("resnet50", "kmeans"): lambda i: 3 + 2 * (i % 7 if i % 5 else 1),
        ("dinov2", "kmeans"): lambda i: int(rng.integers(-2, 3)),
        ("DINOV2", "KMeans"): lambda i: i % 2,
        ("glcm", "spectral"): lambda i: 0,
        ("hog", "a/b=c d%"): lambda i: int(i == 4),
        ("sift", "kmeans"): lambda i: i,
        ("sift", "same as labels"): lambda i: i % 7,
    }
    rows = []
    for run, assign_cluster in clusterings.items():
        for i in range(1, 12 if run == ("sift", "kmeans") else 110):
            coordinates = (
                [None, 1e-300, -0.0] if i % 10 == 0 else rng.standard_normal(3).tolist()
            )
            rows.append(
                (
                    i,
                    *run,
                    *coordinates,
                    labels[i % 7],
                    assign_cluster(i),
                    paths[i % len(paths)],
                )
            )
    rows += [
        (1, "one", "row", 0.0, math.inf, math.nan, "pear", 0, None),
        (2, "", "no label", 0.0, 0.0, 0.0, None, 0, None),
    ]
    return rows + rows[::9] + [(999, "no", "members", 0.0, 0.0, 0.0, "pear", 0, None)]


def _make_result_files():
    header = "x,y,z,label,cluster,image_path\n"
    valid_records = "".join(
        f"{i},0.5,-1e-3,pear,{i % 2},./pear/{'dot' if i % 3 else 'gone'}.png\n"
        for i in range(41)
    )
    edge_case_records = (
        '1,2,3,"a ""b"", c\r\nd",0,\r\n\r\n.5,+2.,1E2, x ,-1,pear\\\n1,2,3,,+7,"pear/dot.png"\n'
        "nan,2,3,a,0,p\n1e999,2,3,a,0,p\n 1,2,3,a,0,p\n1d,2,3,a,0,p\n0x1,2,3,a,0,p\n,2,3,a,0,p\n"
        '1,2,3,a,1.0,p\n1,2,3,a,2147483648,p\n1,2,3,a,0\n1,2,3,a,0,p,q\n \n""\n1,2,3,9" pie,0,p\n1,2,3,"cut'
    )
    metrics_header = "ami,ari,silhouette,v_measure,descriptor,name_model,feature,model,explained_variance_sum\n"
    files = {
        "a/save_clustering__hog__kmeans.csv": header + valid_records,
        "b/SAVE_CLUSTERING__HOG__KMeans.CSV": header
        + "1,2,3,pear,0,pear/dot.png\n" * 2,
        "c/save_clustering__hog__kmeans.csv": header + "1,2,?,pear,0,p\n",
        "a/save_clustering__gray_histogram__gmm_diag.csv": "\n"
        + header
        + edge_case_records,
        "a/deep/save_clustering__new one__k=1.csv": 'Unnamed: 0,"cluster",z,y,x,x\r\n0,1,2,3,4,5\r\n',
        "a/save_clustering__sift__kmeans.csv": "x,Y,label\n1,2,a\n",
        "a/save_clustering__sift__spectral.csv": "",
        "a/save_clustering__glcm__kmeans.csv": header,
        "a/save_clustering__a__b__c.csv": header + valid_records,
        "a/save_clustering____b.csv": header + valid_records,
        "a/save_clustering__hog__kmeans.csv.bak": header + valid_records,
        "save_clustering__hog__kmeans.csv": header + valid_records,
        "d/notes.txt": "nothing here",
        "a/save_metric__hog__kmeans.csv": metrics_header
        + "0.5,0.25,-1e-2,0.5,HOG,kmeans,hog,kmeans,\n",
        "b/save_metric__HOG__kmeans.csv": (
            "Unnamed: 0,ari,ari,inertia,ami,model,\r\n1\r\n0,0.75,x,12,0.1,3,4\r\n1,0.5,1,,nan,3,4\r\n"
        ),
        "c/save_metric__hog__kmeans.csv": metrics_header,
        "a/save_metric__sift__kmeans.csv": metrics_header
        + "0.5,,0.125,0.5,SIFT,kmeans,sift,kmeans,0.9",
        "b/save_metric__sift__kmeans.csv": "remark\nfine\n",
        "a/sweep_silhouette__hog__kmeans.json": (
            '{\n  "10": 0.5,\n  "5": 0.5,\r\n\t"25": null, "10": 2.5E-1, "\\u0037": -1\n}\n'
        ),
        "b/sweep_silhouette__hog__kmeans.json": '{"5":0.1,"10":0.3,"999999999":0.3}',
    }
    invalid_sweeps = [
        "",
        "{}",
        "[1]",
        '{"5": 0.1',
        '{"5": 0.1,}',
        '{"5": 0.1} x',
        '{"05": 0.1}',
        '{"5": "0.1"}',
        '{"5": NaN}',
    ]
    invalid_sweeps += [
        '{"5": 1e999}',
        '{"5": true}',
        '{"5": .5}',
        '{"1234567890": 1}',
        '{"5": 0.1, "best": 5}',
        "{'5': 0.1}",
    ]
    files |= {
        f"e{i}/sweep_silhouette__glcm__kmeans.json": content
        for i, content in enumerate(invalid_sweeps)
    }
    return [
        (path, START + timedelta(hours=i // 2), content)
        for i, (path, content) in enumerate(files.items())
    ]


def _make_models(rng):
    perturbed_centers = _make_class_centers(32) + 0.05 * rng.standard_normal(
        (len(LABELS), 32)
    )
    centers = [*perturbed_centers, perturbed_centers[0], np.full(32, 50.0)]
    visual_words = rng.uniform(0, 220, (12, 128))
    visual_words[7] = visual_words[2]
    shapes = {
        "conv1": [16, 3, 8, 8],
        "bias1": [16],
        "conv2": [64, 16, 3, 3],
        "bias2": [64],
        "patch": [48, 3, 14, 14],
        "place": [256, 48],
        "probe": [48],
    }
    return {
        "stored_centers": [
            (40 - 7 * i, center, rng.uniform(0.01, 0.02, 32), 1.0 + i)
            for i, center in enumerate(centers)
        ],
        "visual_words": [(5 - 3 * i, word) for i, word in enumerate(visual_words)],
        "net_weights": [
            (name, shape, rng.normal(0, 0.05, math.prod(shape)).tolist())
            for name, shape in shapes.items()
        ],
    }
