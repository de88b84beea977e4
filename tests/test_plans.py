"""What Spark makes of the plans: how much a task has to hold and whether the JVM compiles the generated code."""

import re

from wardflow.plans import detail

#: The JVM leaves methods with more bytecode than this to its interpreter.
COMPILED_BYTES = 8000


def test_alarm_flags_sort_narrow_rows_once_in_compiled_code(spark, sf001, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        flags = detail.dwd_alarm_flags(spark, sf001)
        flags.explain()
        plan = capsys.readouterr().out
        flags.explain("codegen")
        code = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Sorting before the shuffle would hold a whole input split of messages in one task.
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < COMPILED_BYTES
