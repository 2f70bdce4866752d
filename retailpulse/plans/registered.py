"""Running the SQL that registered tasks bring along.

A task's text holds one or more queries.  Spark runs each as a subquery, which
cannot hold a statement that changes anything, so no task affects another.
The report day is bound as a typed value.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.session import checkpoint_dir

#: Queries that run side by side.
AT_ONCE = 4
#: Stands for a line break in texts that pass through the queue.
LINE_BREAK = "#13"
#: Quoted text, the end of a statement, or the report day.
MARKS = re.compile(r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`|;|@day\b""", re.DOTALL)


def split_statements(text: str) -> list[str]:
    """The statements of a task's text that end with ``;``, with ``@day`` as the parameter ``:day``."""
    statements, current, at = [], "", 0
    text = text.replace(LINE_BREAK, "\n")
    for mark in MARKS.finditer(text):
        current += text[at : mark.start()]
        at = mark.end()
        if mark[0] == ";":
            statements.append(current.strip())
            current = ""
        else:
            current += ":day" if mark[0] == "@day" else mark[0]
    return [s for s in statements if s]


def registered_sql_reports(spark: SparkSession, tables: dict[str, DataFrame], definitions: DataFrame,
                           day: date) -> DataFrame:
    """The rows of every task's last query for a day, as text, in one table.

    ``tables`` are the views that queries may read.  A task without a query, or
    with one that fails or is no query, gives one row marked as failed, and the
    others go on.  Queries that several tasks share run once, and a join hands
    their rows to these tasks.  Only the distinct SQL texts reach the driver;
    results are stored in a new folder below the checkpoint folder.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/registered-{uuid.uuid4().hex}"

    def run(statement: str, number: int) -> bool:
        try:
            found = spark.sql(f"SELECT * FROM (\n{statement}\n)", args={"day": day})
            names = [f"_{k}" for k in range(len(found.columns))]
            cells = F.array(*[F.col(n).cast("string") for n in names])
            found.toDF(*names).select(cells.alias("cells")).write.parquet(f"{folder}/statement={number}")
        except PySparkException:
            return False
        return True

    definitions = definitions.select("task_name", "sql").checkpoint()
    texts = {r["sql"]: split_statements(r["sql"] or "") for r in definitions.select("sql").distinct().collect()}
    numbers = {s: k for k, s in enumerate(dict.fromkeys(s for found in texts.values() for s in found))}
    with ThreadPoolExecutor(AT_ONCE) as pool:
        done = dict(zip(numbers, pool.map(run, numbers, numbers.values())))
    last = [(text, numbers[found[-1]]) for text, found in texts.items() if found and all(done[s] for s in found)]
    tasks = definitions.join(
        spark.createDataFrame(last, "sql string, statement int"), "sql", "left").drop("sql")
    failed = tasks.where("statement is null").select("task_name", F.lit(True).alias("failed"),
                                                     F.lit(None).cast("array<string>").alias("cells"))
    if not last:
        return failed
    results = spark.read.schema("cells array<string>, statement int").parquet(folder)
    return tasks.join(results, "statement").select("task_name", F.lit(False).alias("failed"), "cells").union(failed)
