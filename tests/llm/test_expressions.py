import random

from pyspark.sql.functions import col

from pixflock.bounded import create_small_dataframe
from pixflock.llm.expressions import replace_spans


def reference_replace_spans(text, spans):
    parts, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_replaces_spans_at_any_offset_in_long_text(spark):
    rng = random.Random(0)
    text = "".join(rng.choices("aé日😀\n\r \0 ", k=8192))
    starts_per_case = (rng.sample(range(8150), count) for count in (1, 3, 40, 900))
    cases = [
        [(rng.choice("xy"), start, start + rng.randint(1, 40)) for start in starts]
        for starts in starts_per_case
    ]
    cases += [
        [],
        [("x", 0, 8192)],
        [("x", 0, 1024), ("y", 1024, 1025), ("x", 3072, 4096), ("y", 8191, 8192)],
    ]
    schema = (
        "case int, text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    input_df = create_small_dataframe(
        spark, [(i, text, spans) for i, spans in enumerate(cases)], schema
    )
    actual_df = input_df.select("case", replace_spans(col("text"), col("spans")))
    assert dict(actual_df.collect()) == {
        i: reference_replace_spans(text, spans) for i, spans in enumerate(cases)
    }
