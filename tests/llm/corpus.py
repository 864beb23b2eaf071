"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from cartlens.sources.local import local_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "row",
    "node",
    "start",
    "size",
    "spans",
    "kept",
    "copies",
    "count",
    "shard",
    "bytes",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate sentences of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def edge_case_rows():
    """Return (ID, text) pairs with nulls, blanks, duplicate rows and IDs, multibyte characters and one long text."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-2, "Two words"),
        (-1, "naïve 🙂 東京\u00a0x\u2003y " + generate_text(-1, 30)),
        (None, generate_text("no id", 60)),
        (None, generate_text("no id either", 60)),
        (900, generate_text("repeated", 80)),
        (900, generate_text("repeated", 80)),
        (901, generate_text("one id", 50)),
        (901, generate_text("two texts", 50)),
        (2**62, generate_text("long", 30_000)),
    ]


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns named like the operators' internal columns."""
    return with_clashing_columns(local_table(spark, rows, schema)).repartition(3)


def with_clashing_columns(df):
    """Add columns with conflicting names, which operators must tolerate and leave unchanged."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def reference_component_ids(ids, adjacency):
    """Return the smallest ID in each node's connected component by traversing a boolean adjacency matrix."""
    labels = {}
    for start in range(len(ids)):
        if start not in labels:
            component, frontier = {start}, [start]
            while frontier:
                unvisited = (
                    set(adjacency[frontier.pop()].nonzero()[0].tolist()) - component
                )
                component |= unvisited
                frontier += unvisited
            labels |= dict.fromkeys(
                component, min({ids[node] for node in component} - {None}, default=None)
            )
    return [labels[node] for node in range(len(ids))]


def assert_runs_no_python(df):
    """Assert that the physical plan runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
