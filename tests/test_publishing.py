"""Publishing merges into the stored table: later, smaller extracts change only their own rows."""

import datetime as dt

from credere.plans import grids


def test_republished_grids_leave_other_grids(spark, tmp_path):
    month, early, late = dt.date(2019, 5, 1), dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1)
    schema = "grid_id long, month date, published_at timestamp_ntz, score_existing double, score_new double, income double"
    for name, rows in {"full": [(i, month, early, 0.1, 0.2, 5.0) for i in range(20)], "late": [(3, month, late, 0.4, 0.5, 6.0)]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/grid_history.parquet")
    stored = f"{tmp_path}/table"
    grids.grid_score_publish(spark, f"{tmp_path}/full", stored)
    for _ in range(2):
        rows = {r.grid_id: (r.score_existing, r.versions) for r in grids.grid_score_publish(spark, f"{tmp_path}/late", stored).collect()}
        assert len(rows) == 20 and rows[3] == (0.4, 2) and rows[4] == (0.1, 1)
