"""DuckDB SQL that states what each job returns, over views named after the loader's
tables (``page_records``, ``dump_files``, ``run_files``). Tests run it next to the Spark
jobs and compare the results.

Each ``<job>.sql`` holds the final SELECT; it runs after the shared definitions in
``link_graph_base.sql`` and the rank rounds built by :func:`rank_rounds_sql`.
"""

from __future__ import annotations

from importlib.resources import files

from ...operators.rank import DAMPING, ROUNDS

_HERE = files(__package__)
_BASE = "link_graph_base.sql"
_RUNS_BASE = "stored_runs_base.sql"
_RUNS_MARK = "-- base: stored_runs"


def rank_rounds_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """CTEs ``r1 .. r<rounds>``: each round sums rank/out_degree over in-edges (parallel
    edges counted) for every ranked title and applies the damping."""
    d = f"{damping!r}::DOUBLE"
    ctes = []
    for k in range(1, rounds + 1):
        ctes.append(
            f"""r{k} AS (
    SELECT u.title, {d} * coalesce(s.s, 0.0) + (1.0::DOUBLE - {d}) / (SELECT n FROM n)::DOUBLE AS rank
    FROM ranked u LEFT JOIN (
        SELECT e.dst, sum(p.rank / o.out_degree * e.edges) AS s
        FROM edges e JOIN r{k - 1} p ON p.title = e.src JOIN outdeg o ON o.title = e.src
        GROUP BY e.dst
    ) s ON s.dst = u.title
)"""
        )
    return ",\n".join(ctes)


def stored_rounds_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """CTEs ``s1 .. s<rounds>`` over stopped runs with a count: each advances the runs
    whose latest committed round is below ``rounds`` by one round. ``s0`` is that
    latest state; ``from_round`` remembers where each run started."""
    d = f"{damping!r}::DOUBLE"
    ctes = [
        """s0 AS (
    SELECT l.run_id, l.iteration, l.title, l.rank, l.outlinks, l.iteration AS from_round
    FROM latest l JOIN counts c ON c.run_id = l.run_id
)"""
    ]
    for k in range(1, rounds + 1):
        p = f"s{k - 1}"
        ctes.append(
            f"""s{k} AS (
    SELECT run_id, iteration, title, rank, outlinks, from_round FROM {p} WHERE iteration >= {rounds}
    UNION ALL
    SELECT x.run_id, x.it + 1 AS iteration, x.title,
           {d} * x.s + (1.0::DOUBLE - {d}) / c.n::DOUBLE AS rank, a.outlinks, x.from_round
    FROM (
        SELECT run_id, iteration AS it, from_round, title, sum(c) AS s FROM (
            SELECT run_id, iteration, from_round, unnest(outlinks) AS title, rank / len(outlinks) AS c
            FROM {p} WHERE iteration < {rounds} AND outlinks IS NOT NULL
            UNION ALL
            SELECT run_id, iteration, from_round, title, 0.0 AS c
            FROM {p} WHERE iteration < {rounds} AND outlinks IS NOT NULL
        ) GROUP BY run_id, iteration, from_round, title
    ) x
    JOIN counts c ON c.run_id = x.run_id
    LEFT JOIN (SELECT run_id, title, outlinks FROM {p} WHERE outlinks IS NOT NULL) a
      ON a.run_id = x.run_id AND a.title = x.title
)"""
        )
    return ",\n".join(ctes)


def resume_sql(rounds: int = ROUNDS, damping: float = DAMPING) -> str:
    """CTEs that restart every stopped run: ``start_state`` (the latest committed stage as
    rank state: stored rounds as they are, out-link lists - rebuilt from in-link lists
    when needed - with 1/N), ``resume_counts`` (stored N, else the number of lists),
    rounds ``q1 .. q<rounds>`` and ``resumed`` (rounds 1 and ``rounds`` of every run)."""
    d = f"{damping!r}::DOUBLE"
    ctes = [
        """ranked_runs AS (SELECT DISTINCT run_id FROM latest)""",
        """iter0_runs AS (SELECT DISTINCT run_id FROM outlists WHERE run_id NOT IN (SELECT run_id FROM ranked_runs))""",
        """red_lists AS (
    SELECT s.run_id, s.title, coalesce(t.l, []::VARCHAR[]) AS links
    FROM (SELECT DISTINCT run_id, src AS title FROM (
            SELECT run_id, unnest(f[2:]) AS src
            FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'red'))
          WHERE src <> '') s
    LEFT JOIN (SELECT run_id, src AS title, list_sort(list(k)) AS l FROM (
            SELECT run_id, f[1] AS k, unnest(f[2:]) AS src
            FROM (SELECT run_id, string_split(line, chr(9)) AS f FROM committed WHERE kind = 'red'))
          WHERE src <> '' AND NOT starts_with(k, 'redLinks') GROUP BY run_id, src) t
    ON t.run_id = s.run_id AND t.title = s.title
    WHERE s.run_id NOT IN (SELECT run_id FROM ranked_runs) AND s.run_id NOT IN (SELECT run_id FROM iter0_runs)
)""",
        """early_lists AS (
    SELECT run_id, title, links FROM outlists WHERE run_id IN (SELECT run_id FROM iter0_runs)
    UNION ALL SELECT run_id, title, links FROM red_lists
)""",
        """resume_counts AS (
    SELECT r.run_id, coalesce(c.n, r.ln)::BIGINT AS n FROM (
        SELECT run_id, count(*) AS ln FROM early_lists GROUP BY run_id
        UNION ALL
        SELECT run_id, count(*) FILTER (WHERE outlinks IS NOT NULL) FROM latest GROUP BY run_id
    ) r LEFT JOIN counts c ON c.run_id = r.run_id
)""",
        """q0 AS (
    SELECT e.run_id, 0 AS iteration, e.title, 1.0::DOUBLE / c.n::DOUBLE AS rank, e.links AS outlinks, 0 AS from_round
    FROM early_lists e JOIN resume_counts c ON c.run_id = e.run_id
    UNION ALL
    SELECT run_id, iteration, title, rank, outlinks, iteration FROM latest
)""",
    ]
    for k in range(1, rounds + 1):
        p = f"q{k - 1}"
        ctes.append(
            f"""q{k} AS (
    SELECT run_id, iteration, title, rank, outlinks, from_round FROM {p} WHERE iteration >= {rounds}
    UNION ALL
    SELECT x.run_id, x.it + 1 AS iteration, x.title,
           {d} * x.s + (1.0::DOUBLE - {d}) / c.n::DOUBLE AS rank, a.outlinks, x.from_round
    FROM (
        SELECT run_id, iteration AS it, from_round, title, sum(c) AS s FROM (
            SELECT run_id, iteration, from_round, unnest(outlinks) AS title, rank / len(outlinks) AS c
            FROM {p} WHERE iteration < {rounds} AND outlinks IS NOT NULL
            UNION ALL
            SELECT run_id, iteration, from_round, title, 0.0 AS c
            FROM {p} WHERE iteration < {rounds} AND outlinks IS NOT NULL
        ) GROUP BY run_id, iteration, from_round, title
    ) x
    JOIN resume_counts c ON c.run_id = x.run_id
    LEFT JOIN (SELECT run_id, title, outlinks FROM {p} WHERE outlinks IS NOT NULL) a
      ON a.run_id = x.run_id AND a.title = x.title
)"""
        )
    ctes.append(
        "resumed AS (\n    SELECT * FROM q1 WHERE iteration = 1\n    UNION ALL\n"
        f"    SELECT * FROM q{rounds} WHERE iteration = {rounds}\n)"
    )
    return ",\n".join(ctes)


def query_sql(name: str) -> str:
    tail = _HERE.joinpath(f"{name}.sql").read_text()
    if tail.startswith(_RUNS_MARK):
        base = _HERE.joinpath(_RUNS_BASE).read_text()
        return f"{base},\n{stored_rounds_sql()},\n{resume_sql()}\n{tail}"
    base = _HERE.joinpath(_BASE).read_text()
    return f"{base},\n{rank_rounds_sql()}\n{tail}"


def expected_result_sql() -> dict[str, str]:
    names = sorted(
        p.name[: -len(".sql")]
        for p in _HERE.iterdir()
        if p.name.endswith(".sql") and p.name not in (_BASE, _RUNS_BASE)
    )
    return {name: query_sql(name) for name in names}
