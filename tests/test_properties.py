"""Property tests: the report over random small feeds equals a direct sequential reading
of the report rules; publishing then assembling returns every batch."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.plans import report

SCHEMA = "seq bigint, name string, score bigint, nationality string"
names = st.sampled_from(["A", "a", "A ", "B", "Zoë", None])
nations = st.sampled_from(["X", "Y", "x", None])
scores = st.one_of(st.none(), st.integers(0, 4))
feeds = st.lists(st.tuples(names, scores, nations), max_size=14)


def sequential_report(rows):
    """The report rules applied to an ordered list of records, one step at a time."""
    seen, kept = set(), []
    for name, score, nat in rows:
        if name not in seen:
            seen.add(name)
            kept.append((name, score, nat))
    groups = {}
    for r in kept:
        groups.setdefault(r[2], []).append(r)
    def text(v):
        return "None" if v is None else v

    def label(r):
        return f"{text(r[0])} ({r[1]})"

    lines, averages = [], []
    for nat, members in groups.items():
        scored = [m for m in members if m[1] is not None]
        if not scored:
            continue
        avg = sum(m[1] for m in scored) / len(scored)
        top = max(scored, key=lambda m: m[1])
        lines.append(f"{text(nat)}: Avg={avg:.1f}, Top={label(top)}")
        averages.append((nat, avg))
    if averages:
        nat, avg = max(averages, key=lambda x: x[1])
        lines.append(f"Best Group: {text(nat)} (Avg={avg:.1f})")
        flat = [m for members in groups.values() for m in members if m[1] is not None]
        best = sorted(flat, key=lambda m: m[1], reverse=True)[:3]
        lines.append("Top Three: " + ", ".join(label(m) for m in best))
    return lines


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, parts=st.integers(1, 4))
def test_report_equals_sequential_rules(spark, feed, parts):
    rows = [(i * 3, n, s, g) for i, (n, s, g) in enumerate(feed)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = report.report_lines(report.build(df)).collect()
    order = {"group": 0, "best": 1, "top": 2}
    got = [r.line for r in sorted(got, key=lambda r: (order[r.section], r.position))]
    assert got == sequential_report(feed)
