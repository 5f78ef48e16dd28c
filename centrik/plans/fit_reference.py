"""Reference SQL for supplied-seed k-means fits: every round unrolled (DuckDB).

`points_sql` must define a CTE `pts(id, f, label)` and `seeds_sql` a CTE
`c0(cluster, c)`. Round n assigns with c{n-1}, summarises the members and
moves the centroids to c{n}; the fit stops at the first round in which no
surviving centroid moved (coordinate change above 1e-12 * max(1, |old|)),
or at max_iter.
"""

from __future__ import annotations


def _dist(dim: int, a: str, b: str) -> str:
    return "sqrt(" + " + ".join(f"({a}[{j}]-{b}[{j}])*({a}[{j}]-{b}[{j}])" for j in range(1, dim + 1)) + ")"


def _round(n: int, dim: int) -> str:
    mean = "[" + ", ".join(f"sum(f[{j}]) / count(*)" for j in range(1, dim + 1)) + "]"
    moved = " OR ".join(
        f"abs(nw.c[{j}] - od.c[{j}]) > 1e-12 * greatest(1.0, abs(od.c[{j}]))" for j in range(1, dim + 1)
    )
    return f"""
a{n} AS (
  SELECT p.id, p.f, p.label, c.cluster, {_dist(dim, "p.f", "c.c")} AS d FROM pts p, c{n - 1} c
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY d, c.cluster) = 1
),
s{n} AS (SELECT cluster, count(*) AS size, sum(d) AS total, {mean} AS c FROM a{n} GROUP BY cluster),
c{n} AS (SELECT cluster, c FROM s{n}),
m{n} AS (
  SELECT count(*) FILTER (WHERE {moved}) AS moved FROM c{n - 1} od JOIN c{n} nw USING (cluster)
),
r{n} AS (
  SELECT {n} AS iteration, (SELECT sum(total / size) FROM s{n}) AS score,
         (SELECT count(*) FROM s{n}) AS clusters, (SELECT moved FROM m{n}) AS moved
)"""


def fit_ctes(points_sql: str, seeds_sql: str, dim: int, max_iter: int) -> str:
    """WITH-clause ending in `history(iteration, score, clusters, moved)`,
    `stop(iteration)` and `final(cluster, centroid, size, mean_distance, iterations, score, converged)`."""
    rounds = ",".join(_round(n, dim) for n in range(1, max_iter + 1))
    all_rounds = " UNION ALL ".join(f"SELECT * FROM r{n}" for n in range(1, max_iter + 1))
    per_cluster = " UNION ALL ".join(
        f"SELECT {n} AS iteration, cluster, c, size, total FROM s{n}" for n in range(1, max_iter + 1)
    )
    return f"""
WITH {points_sql},
{seeds_sql},
{rounds},
rounds AS ({all_rounds}),
stop AS (SELECT coalesce(min(iteration) FILTER (WHERE moved = 0), {max_iter}) AS iteration FROM rounds),
history AS (SELECT r.* FROM rounds r, stop WHERE r.iteration <= stop.iteration),
final AS (
  SELECT k.cluster, k.c AS centroid, k.size, k.total / k.size AS mean_distance,
         stop.iteration::INTEGER AS iterations, r.score, r.moved = 0 AS converged
  FROM ({per_cluster}) k, stop, rounds r
  WHERE k.iteration = stop.iteration AND r.iteration = stop.iteration
)
"""


def fit_label_share_sql(points_sql: str, seeds_sql: str, dim: int, max_iter: int, label_name: str) -> str:
    """Label mix of the stopping round's assignment, with the fit's iterations and score."""
    tagged = " UNION ALL ".join(
        f"SELECT {n} AS iteration, cluster, label FROM a{n}" for n in range(1, max_iter + 1)
    )
    return fit_ctes(points_sql, seeds_sql, dim, max_iter) + f""",
last AS (SELECT t.cluster, t.label FROM ({tagged}) t, stop WHERE t.iteration = stop.iteration),
counted AS (SELECT cluster, label, count(*) AS n FROM last GROUP BY cluster, label)
SELECT c.cluster, c.label AS {label_name}, sum(c.n) OVER (PARTITION BY c.cluster) AS size, c.n,
       c.n * 100.0 / sum(c.n) OVER (PARTITION BY c.cluster) AS pct,
       stop.iteration::INTEGER AS iterations, r.score
FROM counted c, stop, rounds r WHERE r.iteration = stop.iteration
"""


def fit_summary_sql(points_sql: str, seeds_sql: str, dim: int, max_iter: int) -> str:
    return fit_ctes(points_sql, seeds_sql, dim, max_iter) + (
        "SELECT cluster, centroid, size, mean_distance, iterations, score, converged FROM final"
    )


def fit_history_sql(points_sql: str, seeds_sql: str, dim: int, max_iter: int) -> str:
    return fit_ctes(points_sql, seeds_sql, dim, max_iter) + (
        "SELECT iteration::INTEGER AS iteration, score, clusters::INTEGER AS clusters, moved::INTEGER AS moved"
        " FROM history"
    )


def specimen_points_sql(cols: list[str]) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"pts AS (SELECT specimen_id AS id, [{', '.join(cols)}] AS f, species AS label"
        f" FROM specimens WHERE {present})"
    )


def centroid_set_sql(set_id: int) -> str:
    return f"c0 AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = {set_id})"
