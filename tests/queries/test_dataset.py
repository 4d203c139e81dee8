import hashlib

from pixflock.queries import dataset, streams
from tests import picture_files
from tests.helpers import assert_same_rows, group_rows, order_by_ids


def listed_files(folder):
    """Return all files with ``label`` (None if misplaced) and ``loads`` (whether loading should succeed) set."""
    files = folder.table("image_files")
    for file in files:
        path_parts = file.path.split("/")
        file.label = path_parts[0] if len(path_parts) == 2 and all(path_parts) else None
        file.loads = file.label is not None and picture_files.is_complete(file.content)
    return files


def classes(folder):
    return sorted(
        group_rows(
            [file for file in listed_files(folder) if file.label], "label"
        ).items()
    )


def test_loaded_images_have_correct_orientation_and_pixels(folder):
    files = [file for file in listed_files(folder) if file.loads]
    for file, row in zip(
        files,
        order_by_ids(
            folder.run(dataset.load_image_folder), "path", [file.path for file in files]
        ),
    ):
        orientation = picture_files.read_orientation(file.content)
        assert (row.label, row.orientation) == (file.label, orientation)
        assert len(row.pixels) == row.height * row.width * 3
        if file.content.startswith(b"\xff\xd8"):
            assert (row.height, row.width) == picture_files.read_image_size(
                file.content
            )[:: -1 if orientation > 4 else 1]
            assert row.lossless_md5 is None
            picture = picture_files.turned(
                picture_files.read_jpeg(folder.spark, file.content), orientation
            )
            assert row.pixels == picture.tobytes()
        else:
            picture = picture_files.turned(
                picture_files.read_lossless(file.content), orientation
            )
            assert (row.height, row.width, row.pixels) == (
                *picture.shape[:2],
                picture.tobytes(),
            )
            assert row.lossless_md5 == hashlib.md5(row.pixels).hexdigest()


def test_skipped_files_are_reported_with_reason(folder):
    rows = folder.run(dataset.skipped_files)
    expected = []
    for file in listed_files(folder):
        reason = (
            "misplaced" if not file.label else "unreadable" if file.content else "empty"
        )
        expected += (
            [] if file.loads else [(file.path, file.label, reason, len(file.content))]
        )
    assert_same_rows(
        [(row.path, row.label, row.reason, row.size_bytes) for row in rows], expected
    )
    assert all(row.detail for row in rows)


def test_class_counts(folder):
    expected = [
        (label, position, len(files), sum(file.loads for file in files))
        for position, (label, files) in enumerate(classes(folder), 1)
    ]
    assert_same_rows(folder.run(dataset.class_counts), expected)


def test_streaming_class_totals(folder):
    expected = []
    for label, files in classes(folder):
        sizes = [
            picture_files.read_image_size(file.content) for file in files if file.loads
        ]
        last_modified = max(file.modified_at for file in files)
        expected.append(
            (
                label,
                len(sizes),
                len(files) - len(sizes),
                sum(h * w for h, w in sizes),
                last_modified,
            )
        )
    assert_same_rows(folder.run(streams.stream_image_folder), expected)
