"""Reading physical plans."""

import re

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan without expression ids; once the rows have been collected, as it finally ran."""
    return re.sub(
        r"#\d+L?", "", rows._jdf.queryExecution().executedPlan().toString()
    ).split("== Initial Plan ==")[0]


def get_output_row_counts(rows: DataFrame, pattern: str) -> list[int]:
    """How many rows each operator gave whose description has the pattern, once the rows have been collected."""
    waiting = [rows._jdf.queryExecution().executedPlan()]
    counts = []
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            waiting.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            waiting.append(node.plan())
        elif re.search(pattern, node.simpleString(100)):
            counts.append(node.longMetric("numOutputRows").value())
        waiting += [
            node.children().apply(place) for place in range(node.children().size())
        ]
    return counts


def get_pre_aggregation_shuffle_keys(plan: str, measure: str) -> list[str]:
    """The keys of every exchange that rows with the measure pass between their scan and their first aggregate."""
    lines, found = plan.splitlines(), []
    for scan in (
        place
        for place, line in enumerate(lines)
        if "FileScan" in line and measure in line
    ):
        depth = len(lines[scan])
        for line in reversed(lines[: scan + 1]):
            if (indent := re.search(r"[A-Za-z*]|$", line).start()) < depth:
                depth = indent
                if re.search(r"partial_(?!first)|WindowGroupLimit", line):
                    break
                found += re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", line)
    return found
