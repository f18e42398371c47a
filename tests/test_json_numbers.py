"""Numbers in payloads keep their value and have one spelling."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from snaplake.functions.json import canonical, is_valid_json, json_type, parse, strict, text
from snaplake.plans import history, lake
from snaplake.session import prepare

LONG = "12345678901234567890123456789012345678901234"


def normalised(spark, texts: list[str]) -> list[str | None]:
    prepare(spark)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string").select("i", canonical("j"))
    return [r[1] for r in sorted(rows.collect())]


def test_equal_values_have_one_spelling(spark):
    groups = [["100", "100.0", "1e2", "1E+2", "1.0e2", "1000e-1", "0.1e3", "100." + "0" * 50],
              ["0", "-0", "0.0", "0e5", "-0.0E-3", "0." + "0" * 60], ["1.5", "15e-1", "0.15E1", "1.50"],
              ["-0.25", "-25e-2"], ["1e-30", "0." + "0" * 29 + "1"], ["1e400", "10e399"], ["1e99999", "0.1e100000"],
              [LONG, LONG + ".0", LONG + "e0"], [LONG + "5", LONG + "50e-1"], ["-" + LONG], ["0." + LONG, LONG + "e-44"],
              ["1e-400", "0.1e-399"], ["1e99999999999999999999"]]
    for group in groups:
        for wrap in ("{}", '{{"b" : [1, {} ],"a":"x"}}'):
            found = set(normalised(spark, [wrap.format(t) for t in group]))
            assert len(found) == 1, (group, found)
            if "9999999999" not in group[0]:
                value = json.loads(found.pop(), parse_int=Decimal, parse_float=Decimal)
                assert value == json.loads(wrap.format(group[0]), parse_int=Decimal, parse_float=Decimal)
    assert normalised(spark, [LONG]) == [LONG]


def test_strings_and_invalid_text_stay(spark):
    strings = ['"1e2"', '{"a": "x, 1e5, y: 2e7 "}', '["\\" 1e5 ", 1e1]', '{"1e5" : " \\\\", "b":1e1}', '"' + "\\n" * 200_000 + ': 1e5"']
    for text_, found in zip(strings, normalised(spark, strings), strict=True):
        assert json.loads(found) == json.loads(text_)
    invalid = ["01e5", "1.e5", ".5e3", "+1e5", "1e", "1e5e5", "1e5 2e5", "--1e5", '{"a":1e5', '"1e5', "[1e5,]", "true1e5", LONG + "x", "-"]
    assert normalised(spark, invalid) == [None] * len(invalid)
    assert not any(r[0] for r in spark.createDataFrame([(t,) for t in invalid], "j string").select(is_valid_json("j")).collect())


def test_numbers_are_found_wherever_json_allows_them(spark):
    for number, value in (("-1e2", "-100"), ("25e-1", "2.5"), (LONG, LONG), (f"-0.{LONG}", f"-{LONG}e-44")):
        texts = [number, f" {number}", f"\t{number}\r", f"\n[{number}]", f'{{"a":{number},"b":[0,{number}, {number}]}}']
        assert normalised(spark, texts) == [value, value, value, f"[{value}]", f'{{"a":{value},"b":[0,{value},{value}]}}']
    # Long digits and exponents inside strings are no numbers, and no space of JSON stands before the last two.
    assert normalised(spark, [f'"{LONG}"', '" 1e2"', '["a:1e2"]', "\x0b1e2", f"\f{LONG}"]) == [f'"{LONG}"', '" 1e2"', '["a:1e2"]', None, None]


def test_random_numbers(spark):
    rng = random.Random(11)

    def digits(most: int) -> str:
        return "".join(rng.choices("0123456789", [6, *[1] * 9], k=rng.randint(1, most)))

    numbers = [f"{rng.choice(['', '-'])}{digits(45).lstrip('0') or '0'}{rng.choice(['', '.' + digits(45)])}"
               f"{rng.choice(['', 'e', 'E-', 'e+']) }" for _ in range(600)]
    numbers = [n + digits(2) if n[-1] in "eE+-" else n for n in numbers]
    for number, found in zip(numbers, normalised(spark, numbers), strict=True):
        assert Decimal(found) == Decimal(number), (number, found)


def test_fields_read_exact_numbers(spark):
    prepare(spark)
    v = parse("j")
    row = spark.createDataFrame([(f'{{"a":1e2,"b":{LONG}}}',)], "j string").select(
        strict(v, "$.a", "int"), text(v, "$.b"), json_type(F.try_variant_get(v, "$.b", "variant"))).first()
    assert tuple(row) == (100, LONG, "number")


def test_jobs_compare_numbers_by_value(spark, workspace):
    """Made-up lines: entity 1 only changes its spelling, 2 its last digit; 3 is staged in two spellings."""
    lines = [(3, 1, '{"n":1e2}'), (4, 1, '{"n":100}'), (3, 2, f'{{"n":{LONG}1}}'), (4, 2, f'{{"n":{LONG}2}}'),
             (3, 3, '{"n":100.0}'), (3, 3, '{"n":1E2}'), (4, 3, '{"n":100}')]
    spark.createDataFrame([("C", s, i, j, "f", k) for k, (s, i, j) in enumerate(lines)],
                          "component string, snapshot_id bigint, id bigint, json string, source_file string, line_no bigint"
                          ).withColumn("staged_at", F.current_timestamp()).write.parquet(f"{workspace}/entity_rows.parquet")
    changed = [("C", 2, "changed")]
    assert [tuple(r) for r in history.snapshot_diff(spark, workspace).collect()] == changed
    assert [tuple(r)[1:] for r in lake.raw_lake_diff(spark, workspace).collect()] == [c[1:] for c in changed]
    churn = history.snapshot_churn(spark, workspace).first()
    assert (churn.added, churn.removed, churn.changed, churn.unchanged) == (0, 0, 1, 2)
    runs = {(r.id, r.valid_from, r.valid_to): r.json for r in history.entity_history(spark, workspace).collect()}
    assert runs == {(1, 3, 4): '{"n":100}', (2, 3, 3): f'{{"n":{LONG}1}}', (2, 4, 4): f'{{"n":{LONG}2}}', (3, 3, 4): '{"n":100}'}
