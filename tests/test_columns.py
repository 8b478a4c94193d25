"""Column naming and selection."""

from __future__ import annotations

import pytest

from consentlens.operators.columns import flatten_user, lowercase_columns, require_columns, select_output_columns


def test_lowercase_keeps_values_and_order(spark):
    df = spark.createDataFrame([("x", "2024-03-01 10:00:00", "Site.Example")], "ID string, Datetime string, domain string")
    out = lowercase_columns(df)
    assert out.columns == ["id", "datetime", "domain"]
    assert out.first().domain == "Site.Example"


def test_lowercase_handles_dotted_names_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A.B` int, c int")
    assert lowercase_columns(df).columns == ["a.b", "c"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "ID int, id int"))


def test_select_output_columns_orders_and_validates(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_output_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        select_output_columns(df, ["d"])


def test_missing_user_column_fails_instead_of_reading_the_session_user(spark):
    with pytest.raises(ValueError):
        require_columns(spark.createDataFrame([(1,)], "id int"), ["user"])


def test_flatten_user(spark):
    df = spark.createDataFrame([("e1", ("FR", "u1", "{}"))], "id string, user struct<country:string,id:string,token:string>")
    assert flatten_user(df).columns == ["id", "user_country", "user_id", "user_token"]
