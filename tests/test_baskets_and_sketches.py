"""Co-purchase clusters against a union-find, sketches against exact counts, text keys against Python."""

import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmetrics.operators import reference_sql
from salesmetrics import jobs
from salesmetrics.operators.baskets import connected_components
from tests.conftest import data_dir
from tests.helpers import duck


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_of_a_long_path_and_a_star(spark):
    # A path 1-2-...-40 (long diameter), a star around 100 and an isolated pair.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 120)] + [(300, 200)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find_components(edges)
    assert got == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copurchase_components_match_union_find(spark, folder):
    path = data_dir(folder)
    pairs = duck(path).execute(
        "SELECT product_a, product_b FROM (" + reference_sql("product_pairs") + ")").fetchall()
    want = _union_find_components(pairs)
    got = {r[0]: (r[1], r[2]) for r in jobs.copurchase_components(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reports_within_their_error(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    exact = dict(con.execute("""SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id)
                                FROM invoice_lines GROUP BY 1""").fetchall())
    got = dict(jobs.approx_distinct_buyers_by_month(spark, path).collect())
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n

    total = con.execute("SELECT count(*) FROM invoice_lines").fetchone()[0]
    counts = dict(con.execute("SELECT product_id, count(*) FROM invoice_lines GROUP BY 1").fetchall())
    top = dict(jobs.approx_top_products(spark, path).collect())
    for pid, n in counts.items():
        if n >= 0.002 * total:
            assert pid in top
        if n < 0.0015 * total:
            assert pid not in top
    for pid, n in top.items():
        assert abs(n - counts[pid]) <= 0.0005 * total

    monetary = sorted(r[0] for r in con.execute(
        "SELECT sum(revenue) FROM (" + _current_sql() + ") WHERE customer_id IS NOT NULL GROUP BY customer_id"
    ).fetchall())
    monetary = [m if m is not None else 0 for m in monetary]
    n = len(monetary)
    for fraction, value in jobs.approx_monetary_quartiles(spark, path).collect():
        ranks = [i + 1 for i, m in enumerate(monetary) if m == value]
        tol = max(1, 0.01 * n)
        assert any(abs(r - fraction * n) <= tol for r in ranks)


def _current_sql():
    return """SELECT * FROM invoice_lines
              QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_line_revenue_ranks(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute(f"""SELECT p.category, c.revenue FROM ({_current_sql()}) c
                                  JOIN products p USING (product_id) WHERE c.revenue IS NOT NULL""").fetchall()
    by_cat = {}
    for cat, rev in rows:
        by_cat.setdefault(cat, []).append(rev)
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_median_line_revenue(spark, path).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[cat]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks)


def _name_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).split()).casefold()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_names_and_country_variants(spark, folder):
    path = data_dir(folder)
    rows = duckdb.sql(f"SELECT customer_id, customer_name, country FROM '{path}/customers.parquet'").fetchall()
    groups = {}
    for cid, name, _ in rows:
        if name is not None:
            groups.setdefault(_name_key(name), []).append(cid)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r[0]: (r[1], list(r[2])) for r in jobs.duplicate_customer_names(spark, path).collect()}
    assert got == want

    spell = {}
    for _, _, country in rows:
        if country is not None:
            key = country.strip().casefold()
            spell.setdefault(key, []).append(country)
    want = {k: (sorted(set(v)), len(v)) for k, v in spell.items() if len(set(v)) >= 2}
    got = {r[0]: (list(r[1]), r[2]) for r in jobs.country_variants(spark, path).collect()}
    assert got == want
