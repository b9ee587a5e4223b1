"""Table names: what is refused, how names are quoted, and the list parser's edge cases."""

from __future__ import annotations

import pytest

from mirrorkit.functions.names import UnsafeTableName, check_name, quote_ident, split_table_lists
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["", "a\n", "shop_order;drop", "../address", "a b", "é", "a`b"])
def test_unsafe_names_are_refused(name):
    with pytest.raises(UnsafeTableName):
        check_name(name)


def test_safe_names_pass_and_quoting_escapes():
    assert check_name("Shop_Order2") == "Shop_Order2"
    assert quote_ident("ns", "a`b") == "`ns`.`a``b`"


def test_list_parser_edges(spark):
    groups = spark.createDataFrame(
        [("g", " a ,\tb,,a, A ,"), ("empty", ""), ("spaces", " , ,"), ("odd", "x;y,../z")],
        "group_name string, table_list string")
    assert_same_rows(split_table_lists(groups), [
        ("g", 1, "a", True), ("g", 2, "b", True), ("g", 3, "A", True),
        ("odd", 1, "x;y", False), ("odd", 2, "../z", False)])
