"""Small test inputs covering edge cases. All data, including the corrupt files, is synthetic."""

import random
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from attrlens.sources.tables import INPUT_SCHEMAS
from tests import plain

HEADER = "image_name,barbe,moustache,lunettes,taille_cheveux,couleur_cheveux"
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}
# Adam7 pass number for each pixel of an 8x8 tile in an interlaced PNG.
_ADAM7_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def encode_png(
    samples: np.ndarray,
    color_type: int = 2,
    depth: int = 8,
    interlaced: bool = False,
    palette=b"",
    filters=range(5),
) -> bytes:
    """Encode a (height, width, channels) array as a PNG, cycling through the given scanline filters."""
    height, width, n_channels = samples.shape
    passes = [samples]
    if interlaced:
        pass_ids = np.array(
            [
                [_ADAM7_PATTERN[y % 8][x % 8] for x in range(width)]
                for y in range(height)
            ]
        )
        passes = [
            [row[mask] for row, mask in zip(samples, pass_ids == pass_id) if mask.any()]
            for pass_id in "1234567"
        ]
    stream = bytearray()
    bytes_per_pixel = max(1, n_channels * depth // 8)
    for rows in passes:
        prev_line = None
        for y, row in enumerate(rows):
            bits = "".join(format(value, f"0{depth}b") for value in row.ravel())
            line = [
                int(bits[start : start + 8].ljust(8, "0"), 2)
                for start in range(0, len(bits), 8)
            ]
            stream.append(filter_type := filters[y % len(filters)])
            stream += bytes(
                (
                    value
                    - plain.predict_png_byte(
                        filter_type, line, prev_line, x, bytes_per_pixel
                    )
                )
                % 256
                for x, value in enumerate(line)
            )
            prev_line = line
    header = struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, interlaced)
    data = zlib.compress(stream)
    chunks = [
        b"IHDR" + header,
        *([b"PLTE" + palette] if palette else []),
        b"IDAT" + data[:5],
        b"IDAT" + data[5:],
        b"IEND",
    ]
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def make_rectangle_image(color: tuple[int, int, int]) -> bytes:
    """Return a PNG of a solid rectangle on a white background."""
    pixels = np.full((20, 30, 3), 255)
    pixels[3:12, 5:25] = color
    return encode_png(pixels)


def _make_annotation_files(rng: random.Random) -> list[tuple]:
    codes = ["3", " 3.7", "+4", "-0.5", "11e0", "110E-1", ".5e1", "5."]
    codes += ["3d", "inf", "0x4", "", "1 2", "\t3", ' "3"', '"8"']
    codes += [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.5",
        "1e400",
        "111",
        ".",
    ]
    attributes = [
        "hair",
        '"hair"',
        "Hair",
        " hair",
        "glasses",
        "facial_hair",
        '"hair_color"',
    ]
    attributes += ['"a""b,c"', "", "#", "smile.wide"]
    files = []
    for file_no in range(60):
        lines = [
            f"{rng.choice(attributes)},{rng.choice(codes)}{rng.choice(['', ',9', ',9,9,9'])}"
            for _ in range(9)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            [*lines, "  ", rng.choice(["", "hair", "\t"])]
        )
        files.append(
            (
                f"s2_{file_no}.csv",
                timestamp_at(file_no * 2.5),
                rng.choice(["", "\N{BYTE ORDER MARK}"]) + text,
            )
        )
    edge_cases = {
        "null.csv": None,
        "empty.csv": "",
        "blank.csv": "\N{BYTE ORDER MARK} \r\n\n",
        "x.v2.csv": "smile,1",
    }
    edge_cases |= dict.fromkeys(
        ["csv_global.csv", "sub/a.csv", "a.CSV", "a.csv.tmp", ".csv"], "hair,3,1"
    )
    return files + [(path, timestamp_at(10), text) for path, text in edge_cases.items()]


def _make_raw_images(prepared_name: str) -> list[tuple]:
    red = make_rectangle_image((200, 0, 0))
    blue = make_rectangle_image((0, 0, 200))
    blank = make_rectangle_image((241, 241, 241))
    return [
        ("a/s8_twice.png", timestamp_at(9), red[:-5]),
        ("b/s8_twice.png", timestamp_at(8), red),
        ("c/s8_twice.png", timestamp_at(1), blank),
        ("s8_twice.png", timestamp_at(5), blue),
        ("s8_late.JPG", timestamp_at(5 + 24 * 60), red),
        (
            "s8_later.jpeg",
            timestamp_at(5.001 + 24 * 60),
            make_rectangle_image((240, 240, 240)),
        ),
        ("S8_a b+%20é.PNG", timestamp_at(0), blue),
        ("s10_blank.png", timestamp_at(4.999), blank),
        ("s10_null.png", timestamp_at(5), None),
        ("007_junk.png", timestamp_at(-60 * 24 * 365 * 60 - 1), b"not a picture"),
        ("007_fine.png", timestamp_at(3), red),
        ("s-2_empty.png", timestamp_at(2), b""),
        (".png", timestamp_at(2), red),
        ("s3_a.png.bak", timestamp_at(2), red),
        ("s3_a.png\n", timestamp_at(2), red),
        ("old.png/s3_a.part", timestamp_at(2), red),
        (f"again/{prepared_name}", timestamp_at(2), None),
    ]


def _make_training_logits(rng: random.Random, stems: list[str]) -> list[tuple]:
    edge_cases = [
        None,
        [],
        [0.0] * 10,
        [0.0] * 12,
        [0.0, -0.0] * 5 + [0.0],
        [None] + [1.0] * 10,
        [800.0, -800.0] * 5 + [0.0],
    ]
    edge_cases += [
        [value, 1.0, 1.0, float("inf"), value, value] + [1.0] * 5
        for value in (float("nan"), float("-inf"))
    ]
    rows = []
    for run_id, epochs in {
        "r0": range(5),
        "r1": range(6),
        "r2": range(5),
        "r3": (0, 1, 2, 3, 7),
    }.items():
        for epoch_no in epochs:
            for index, stem in enumerate([*stems, "unlabelled"]):
                valid_logits = [rng.gauss(0, 2) for _ in range(11)]
                logits = (
                    None
                    if epoch_no == 7
                    else rng.choice(edge_cases) if rng.random() < 0.15 else valid_logits
                )
                rows.append(
                    (
                        run_id,
                        epoch_no,
                        index // 7,
                        timestamp_at(min(epoch_no, 4)),
                        stem,
                        logits,
                    )
                )
    return rows + rng.sample(rows, 50) + rows[:1] * 500


def _make_prediction_rows(rng: random.Random, image_names: list[str]) -> list[tuple]:
    def random_label(n_classes: int) -> int | None:
        return (
            rng.choice([None, -1, 9])
            if rng.random() < 0.08
            else rng.randrange(n_classes)
        )

    image_names = (
        image_names * 5 + [f"s{i % 12}_{i}.png" for i in range(1500)] + [None] * 20
    )
    file_versions = [
        ("predictions_s8.csv", 5),
        ("predictions_S8.csv", 5),
        ("predictions_s1.csv", 1),
        ("predictions_s1.csv", 9),
    ]
    rows = []
    for line_no in range(1, 12_000):
        file_name, minutes = rng.choice(file_versions)
        name = "placeholder.png" if rng.random() < 0.34 else rng.choice(image_names)
        rows.append(
            (
                file_name,
                timestamp_at(minutes),
                line_no,
                name,
                random_label(2),
                random_label(2),
                random_label(2),
                random_label(3),
                random_label(5),
            )
        )
    rows += [
        ("predictions_nulls.csv", timestamp_at(7), 1, None, None, 1, 1, None, 9),
        ("predictions_one.csv", timestamp_at(8), 1, "", 0, 0, 0, 0, 0),
    ]
    return rows


def _make_prediction_files() -> list[tuple]:
    texts = {
        "predictions_s8.csv": (
            f"{HEADER}\nplaceholder.png,1,1,1,1,1\ns2_1.png,0,0,0,0,0\ns2_2.png,1.0, 1 ,0.5,NaN,2147483648"
        ),
        "predictions_one.csv": f"\r\n  \r\n{HEADER}\r\n",
        "predictions_.csv": (
            'x,"barbe",image_name,barbe\n9,1,"a ""b"", c.png",0\n\n9,-1.00,"",0\n9\n9,1e0, padded.png ,'
        ),
        "predictions_ragged.csv": f"{HEADER}\na.png,1,1,1,1,1\nb.png,1,1,1,1,1,",
        "predictions_headless.csv": "a.png,1,1,1,1,1",
        "predictions_spaced.csv": " image_name\na.png",
        "predictions_null.csv": None,
        "predictions_blank.csv": " \n",
        "Predictions_s1.csv": f"{HEADER}\na.png,1,1,1,1,1",
    }
    return [(name, timestamp_at(5), text) for name, text in texts.items()] + [
        ("predictions_z.csv", timestamp_at(10), f"{HEADER}\ns2_3.png,,1")
    ]


def _make_search_requests(rng: random.Random) -> list[tuple]:
    flags = [None] * 8 + ["true", "TRUE", "false", "any", "", " true"]
    limits = ["20"] * 5 + [
        None,
        "0",
        "1",
        " +7 ",
        "-1",
        "x",
        "",
        "9" * 18,
        "9" * 19,
        "5\n",
    ]
    offsets = [None, None, "20", "255", "700", "1400", "-0", "-3", "2.0", "9" * 18]
    colors = [None] * 4 + ["", "any", "red", "blond", "Red"]
    lengths = [None] * 4 + ["any", "short", "bald", " long"]
    rows = [
        (request_id, timestamp_at(request_id), "20", None, None, None, None, None, None)
        for request_id in range(4000)
    ]
    for request_id in range(4000, 4600):
        parameters = map(
            rng.choice, (limits, offsets, flags, flags, flags, colors, lengths)
        )
        rows.append((request_id, timestamp_at(rng.uniform(-3000, 3000)), *parameters))
    return rows + rng.sample(rows, 300)


def _make_folder_polls(rng: random.Random) -> list[tuple]:
    rows = []
    for poll_id in range(9000):
        folder = "/hot" if rng.random() < 0.45 else f"/folder{rng.randrange(40)}"
        polled_at = timestamp_at(poll_id // 7 - rng.choice([0] * 9 + [500]))
        rows.append((poll_id, folder, polled_at, rng.choice([None, 0, 5, 5, 6, 7, 8])))
    return rows + rng.sample(rows, 300)
