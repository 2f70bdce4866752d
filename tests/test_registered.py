import os
from datetime import date

from retailpulse.plans import jobs
from retailpulse.plans.registered import registered_sql_reports, split_statements
from tests.oracle import duck_rows


def test_statements_end_outside_quotes():
    text = "select ';@day' as a,#13 @day as b; ; select `x;y`, \"it\\\";s\" from t where d = @day;select @day"
    assert split_statements(text) == ["select ';@day' as a,\n :day as b", "select `x;y`, \"it\\\";s\" from t where d = :day"]


def test_failing_tasks_leave_the_others_alone(spark):
    # Task texts made up for the test, some of them broken or harmful.
    tasks = {
        "both": "select 1; select n, @day, null, '@day;' from t order by n -- all#13;", "again": "select n, n from t;",
        "empty": "select n from t where n > 9;", "drop": "drop view t; select 1;", "none": "select 1", "syntax": "selec 1;",
        "runtime": "select raise_error('no') from t; select 1;", "insert": "insert into t values (3);", "quote": "select 'a;",
    }
    definitions = spark.createDataFrame(list(tasks.items()), "task_name string, sql string")
    own = spark.newSession()
    table = own.createDataFrame([(1,), (2,), (2,)], "n int")
    got = [tuple(r) for r in registered_sql_reports(own, {"t": table}, definitions, date(2014, 6, 11)).collect()]
    rows = [("both", False, [str(n), "2014-06-11", None, "@day;"]) for n in (1, 2, 2)]
    rows += [("again", False, [str(n), str(n)]) for n in (1, 2, 2)]
    rows += [(t, True, None) for t in ("drop", "none", "syntax", "runtime", "insert", "quote")]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_tasks_that_share_a_query_do_not_grow_the_plan(spark):
    def report(count):
        tasks = spark.range(count).selectExpr("concat('task', id) task_name", "'select n from t;' sql")
        own = spark.newSession()
        return registered_sql_reports(own, {"t": own.range(2).toDF("n")}, tasks, date(2014, 6, 11))

    few, many = report(2), report(60)
    assert many.count() == 120 and many.where("failed").count() == 0
    lines = [len(d._jdf.queryExecution().analyzed().toString().splitlines()) for d in (few, many)]
    assert lines[0] == lines[1]


def test_registered_tasks_of_the_tables(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = jobs.registered_sql_reports(spark, path).collect()
    assert got and not any(r["failed"] for r in got)
    _, all_stores = duck_rows(path, "SELECT store_id, sum(amount)::varchar FROM sale_tickets "
                                    "WHERE sale_date = DATE '2014-06-11' GROUP BY store_id")
    assert {tuple(r["cells"]) for r in got} <= set(all_stores)
