"""Grades of customer messages: held-out accuracy, and texts that count as equal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientele.llm import message_grades, queries

SCHEMA = "message_id bigint, message_text string, severity int"
#: Made-up messages with the grades that a reader might give.
SAID = [("Where is my parcel", 0), ("What a ridiculous shop", 1), ("You are idiots", 2), ("Worthless scum", 3), ("I will find you", 4)]


def test_held_out_grades_are_closer_than_the_commonest(spark, tables_dir):
    found = queries.abusive_messages(spark, tables_dir).cache()
    assert found.count() == spark.read.parquet(f"{tables_dir}/customer_messages.parquet").count()
    usual = found.where("given IS NOT NULL AND NOT held_out").groupBy("given").count().orderBy(F.desc("count"), "given").first().given
    error, plain = found.where("held_out").agg(F.avg(F.abs(F.col("grade") - F.col("given"))), F.avg(F.abs(F.col("given") - usual))).first()
    assert error < 0.6 * plain


@pytest.mark.parametrize("part", [5_000, 300])
def test_case_blanks_and_held_out_grades_change_nothing(spark, part):
    rows = [(k, SAID[k % 7 % 5][0], SAID[k % 7 % 5][1]) for k in range(1500)]
    odd = [(9001, "YOU  ARE IDIOTS\n", None), (9002, None, None), (9003, "  \t", 7), (9005, "You are idiots", 0), (9005, "You are idiots", 0)]
    found = message_grades.grade_messages(spark.createDataFrame(rows + odd, SCHEMA), F.col("message_id") % 5 == 0, part).collect()
    assert len(found) == 1505
    by_id = {r.message_id: r for r in found}
    assert by_id[9001].expected == by_id[9005].expected == by_id[2].expected
    assert (by_id[9002].expected, by_id[9003].grade, by_id[9003].given) == (0, 0, None) and by_id[9005].held_out
    assert all(by_id[k].grade == SAID[k][1] for k in range(5))


def test_without_grades_only_blank_texts_have_one(spark):
    rows = [(1, "You are idiots", None), (2, "", None), (5, "Thanks", 0)]
    found = message_grades.grade_messages(spark.createDataFrame(rows, SCHEMA), F.col("message_id") % 5 == 0).collect()
    assert {r.message_id: r.grade for r in found} == {1: None, 2: 0, 5: None}
    assert message_grades.grade_messages(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    alike = message_grades.grade_messages(spark.createDataFrame([(k, "Thanks", 2) for k in range(50)], SCHEMA), F.lit(False))
    assert {r.grade for r in alike.collect()} == {2}
