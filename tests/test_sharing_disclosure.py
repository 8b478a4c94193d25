"""What sites would gain by sharing answers, and figures without small groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from consentlens.operators.disclosure import public_consent_report
from consentlens.operators.sharing import consent_sharing_gain
from consentlens.plans.report import survivors_with_consent
from tests.conftest import event, events_df


def test_saved_requests_match_a_plain_count(spark):
    rng = random.Random(5)
    sites, types = ["s1", "s2", "S2", "s3", None], ["pageview", "consent.asked", "consent.given", "consent.asked"]
    # Few distinct seconds, so that requests and answers often share one; "busy" has most of the events.
    rows = [event(f"e{i}", f"2024-03-01 10:00:{rng.randrange(30):02d}" if i % 25 else "2024-03-01", rng.choice(types),
                  rng.choice(sites), uid=rng.choice(["busy"] * 6 + [f"u{n}" for n in range(12)] + [None])) for i in range(300)]
    timed = [(r[4][1], r[2], r[3], r[1]) for r in rows if r[4][1] and r[2] and len(r[1]) == 19]
    common, saved = Counter(), Counter()
    for visitor in {v for v, *_ in timed}:
        for pair in combinations(sorted({s for v, s, *_ in timed if v == visitor}), 2):
            common[pair] += 1
    for visitor, site, kind, at in timed:
        answered = {s for v, s, k, t in timed if v == visitor and k == "consent.given" and t < at}
        if kind == "consent.asked" and site not in answered:
            saved.update(tuple(sorted((site, other))) for other in answered)
    got = {(r.domain_a, r.domain_b): (r.common_visitors, r.saved_requests)
           for r in consent_sharing_gain(survivors_with_consent(events_df(spark, rows))).collect()}
    assert sum(saved.values()) > 10
    assert got == {pair: (n, saved[pair]) for pair, n in common.items()}


def test_small_groups_are_merged_or_left_out(spark):
    rows = []

    def visits(day, site, country, visitors):
        for v in visitors:
            rows.append(event(f"e{len(rows)}", f"{day} 10:00:00", domain=site, country=country, uid=v))

    people = [f"u{n}" for n in range(12)]
    visits("2024-03-01", "s1", "FR", [*people[:4], *people[:4], None, None])  # large enough with four
    visits("2024-03-01", "s1", "DE", people[:3])
    visits("2024-03-01", "s1", None, [people[0], people[5], None])  # with DE: four visitors, one of them twice
    visits("2024-03-01", "s2", "FR", people[:2])
    visits("2024-03-01", None, "FR", [people[2], people[3], None])  # with s2: four again
    visits("2024-03-02", "s1", "FR", people[:3])  # alone on its day
    visits("2024-03-03", "s1", "FR", [None] * 9)
    got = public_consent_report(survivors_with_consent(events_df(spark, rows)), least_visitors=4)
    found = {(r.day, r.level, r.domain, r.user_country): (r.visitors, r.pageviews, r.avg_pageviews_per_user) for r in got.collect()}
    assert found == {
        ("2024-03-01", "country", "s1", "FR"): (4, 10, 2.5),
        ("2024-03-01", "site", "s1", None): (4, 6, 1.5),
        ("2024-03-01", "day", None, None): (4, 5, 1.25),
    }
