"""The dimension of tools and the choice of current rows by a tool's name."""

import pytest

from sprintlake.plans.dimensions import current_rows_of_tool, roles_history, tools_history
from tests.oracle import data_dir


def test_a_new_name_opens_a_version(spark, tmp_path):
    src, root = data_dir("odd"), str(tmp_path)

    def versions(names):
        return sorted((r.tool_id, r.seq, r.tool_name, r.is_current) for r in tools_history(spark, src, names, root).collect())

    first = [(1, 1, "tracker", True), (2, 1, "tool 2", True)]
    assert versions({1: "tracker"}) == first
    # The same names again change nothing.
    assert versions({1: "tracker"}) == first
    assert versions({1: "tracker", 2: "Wiki"}) == [(1, 1, "tracker", True), (2, 1, "tool 2", False), (2, 2, "Wiki", True)]


def test_current_rows_by_tool_name(spark, tmp_path):
    src = data_dir("sf0.001")
    tools, roles = tools_history(spark, src, warehouse=str(tmp_path)), roles_history(spark, src)
    assert current_rows_of_tool(roles, tools, "TRACKER").count() == roles.where("is_current").count() > 0
    with pytest.raises(ValueError, match="no tool is named"):
        current_rows_of_tool(roles, tools, "other")
