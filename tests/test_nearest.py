import numpy as np
from pyspark.sql import functions as F
from credere.plans.spatial import score_grids


def test_training_rows_of_grid_scores_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.createDataFrame([("m", i, 20 + i / 1000, 78.0, i % 3, i % 2) for i in range(30)],
                                 "run string, case_id long, lat double, lon double, grid_id long, y int")
    grids = rows.groupBy("grid_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    found = score_grids(rows.mapInArrow(noted, rows.schema), grids, 5, F.array(F.lit("m")), "n").collect()
    assert sorted((r.grid_id, r.n) for r in found) == [(0, 10), (1, 10), (2, 10)] and seen.value == 30
