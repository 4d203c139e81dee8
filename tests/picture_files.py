"""Helpers to encode small test images and decode lossless formats independently of pixflock."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def make_exif(orientation, byte_order="<"):
    """Build an EXIF (TIFF) block containing an unrelated tag and the orientation tag."""
    tags = {0x0100: 7, 0x0112: orientation}
    entries = b"".join(
        struct.pack(byte_order + "HHIHH", tag, 3, 1, value, 0)
        for tag, value in tags.items()
    )
    return (
        (b"II" if byte_order == "<" else b"MM")
        + struct.pack(byte_order + "HIH", 42, 8, 2)
        + entries
        + bytes(4)
    )


def png(image, exif=None, palette=None):
    """Encode a grayscale, grayscale-alpha, RGB, RGBA or palette-indexed image as PNG bytes."""

    def chunk(name, data):
        return (
            struct.pack(">I", len(data))
            + name
            + data
            + struct.pack(">I", zlib.crc32(name + data))
        )

    image = np.atleast_3d(np.uint8(image))
    color_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[image.shape[2]]
    chunks = [
        chunk(
            b"IHDR",
            struct.pack(
                ">IIBBBBB", image.shape[1], image.shape[0], 8, color_type, 0, 0, 0
            ),
        )
    ]
    chunks += (
        [chunk(b"PLTE", np.uint8(palette).tobytes())] if palette is not None else []
    )
    chunks += [chunk(b"eXIf", exif)] if exif else []
    chunks += [
        chunk(b"IDAT", zlib.compress(b"".join(b"\0" + row.tobytes() for row in image))),
        chunk(b"IEND", b""),
    ]
    return PNG_SIGNATURE + b"".join(chunks)


def bmp(image):
    height, width, _ = image.shape
    data = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in image[::-1]
    )
    header = struct.pack(
        "<IIIIiiHHIIiiII",
        54 + len(data),
        0,
        54,
        40,
        width,
        height,
        1,
        24,
        0,
        len(data),
        0,
        0,
        0,
        0,
    )
    return b"BM" + header + data


def encode_with_jdk(spark, image, image_format):
    """Encode an image in the given format using the JDK's ImageIO."""
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(
        jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(png(image))),
        image_format,
        output,
    )
    return bytes(output.toByteArray())


def read_jpeg(spark, content):
    """Decode a JPEG to RGB by transcoding it with the JDK to BMP (three channels) or PNG (otherwise)."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(
        image, "bmp" if image.getRaster().getNumBands() == 3 else "png", output
    )
    return read_lossless(bytes(output.toByteArray()))


def jpeg(spark, image, exif=None):
    content = encode_with_jdk(spark, image, "jpeg")
    if exif is None:
        return content
    first_segment_end = 4 + int.from_bytes(content[4:6])
    exif_segment = b"\xff\xe1" + struct.pack(">H", len(exif) + 8) + b"Exif\0\0" + exif
    return content[:first_segment_end] + exif_segment + content[first_segment_end:]


def is_complete(content):
    """Return whether an image file is complete, assuming truncation is the only form of corruption."""
    if content.startswith(PNG_SIGNATURE):
        return content[-8:-4] == b"IEND"
    if content.startswith(b"\xff\xd8"):
        return content.endswith(b"\xff\xd9")
    return (
        content.startswith(b"BM")
        and len(content) > 54
        and int.from_bytes(content[2:6], "little") == len(content)
    )


def read_orientation(content):
    for tag, endian in (
        (b"\x12\x01\x03\x00\x01\x00\x00\x00", "little"),
        (b"\x01\x12\x00\x03\x00\x00\x00\x01", "big"),
    ):
        if tag in content and not content.startswith(b"BM"):
            orientation = int.from_bytes(content.partition(tag)[2][:2], endian)
            return orientation if 1 <= orientation <= 8 else 1
    return 1


def read_image_size(content):
    if content.startswith(b"\xff\xd8"):
        return struct.unpack_from(">HH", content, content.index(b"\xff\xc0\x00") + 5)
    return read_lossless(content).shape[:2]


def turned(image, orientation):
    """Apply an EXIF orientation (1-8) as an optional horizontal flip, then 90-degree counterclockwise rotations."""
    flip = orientation in (2, 4, 5, 7)
    rotations = [0, 0, 2, 2, 1, 3, 3, 1][orientation - 1]
    return np.rot90(np.fliplr(image) if flip else image, rotations)


def read_lossless(content):
    """Decode a 24-bit BMP or a non-interlaced 8-bit PNG to an RGB array."""
    if content.startswith(b"BM"):
        pixel_offset, _, width, height = struct.unpack_from("<IIii", content, 10)
        rows = np.frombuffer(content, np.uint8, offset=pixel_offset).reshape(
            abs(height), -1
        )
        return rows[:: -1 if height > 0 else 1, : 3 * width].reshape(-1, width, 3)[
            ..., ::-1
        ]

    chunks, offset = {}, 8
    while offset < len(content):
        length, name = struct.unpack_from(">I4s", content, offset)
        chunks[name] = chunks.get(name, b"") + content[offset + 8 : offset + 8 + length]
        offset += length + 12
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    rows = [[0] * (channels * (width + 1))]
    for filter_type, *values in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * channels
        for i, value in enumerate(values):
            left, up, upper_left = row[i], rows[-1][i + channels], rows[-1][i]
            if filter_type == 4:
                predictor = min(
                    (left, up, upper_left),
                    key=lambda candidate: abs(left + up - upper_left - candidate),
                )
            else:
                predictor = (0, left, up, (left + up) // 2)[filter_type]
            row.append((value + predictor) % 256)
        rows.append(row)
    image = np.uint8(rows)[1:, channels:].reshape(height, width, channels)
    if color_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[..., 0]]
    return image[..., :3] if channels > 2 else image[..., [0, 0, 0]]
