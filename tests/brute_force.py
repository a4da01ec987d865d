"""Plain Python reference for the neighbourhood formulas, using exact fractions and favouring clarity over speed."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction


class ReferenceRatingMatrix:
    def __init__(self, ratings):
        self.raters = defaultdict(dict)
        for user, business, stars in ratings:
            if None not in (user, business, stars) and math.isfinite(stars):
                self.raters[business][user] = max(
                    stars, self.raters[business].get(user, stars)
                )

    def common(self, a, b):
        ratings_a = self.raters.get(a, {})
        ratings_b = self.raters.get(b, {})
        return [
            (ratings_a[user], ratings_b[user])
            for user in ratings_a.keys() & ratings_b.keys()
        ]

    def moments(self, min_coraters):
        rows = []
        for a in self.raters:
            for b in self.raters:
                coratings = self.common(a, b)
                if a < b and len(coratings) >= min_coraters:
                    terms = [(x, y, x * y, x * x, y * y) for x, y in coratings]
                    rows.append((a, b, len(coratings), *map(sum, zip(*terms))))
        return rows

    def similarity(self, a, b, min_coraters=10):
        coratings = [(Fraction(str(x)), Fraction(str(y))) for x, y in self.common(a, b)]
        if len(coratings) < min_coraters:
            return 0.5
        mean_x, mean_y = (sum(values) / len(coratings) for values in zip(*coratings))
        covariance = sum((x - mean_x) * (y - mean_y) for x, y in coratings)
        variance_product = sum((x - mean_x) ** 2 for x, _ in coratings) * sum(
            (y - mean_y) ** 2 for _, y in coratings
        )
        return float(covariance) / math.sqrt(variance_product) if covariance else 0.5

    def predict(self, user, business, k=100, min_coraters=10):
        candidates = [
            (
                self.similarity(business, other_business, min_coraters),
                other_business,
                raters[user],
            )
            for other_business, raters in self.raters.items()
            if user in raters
        ]
        neighbours = sorted(
            candidates, key=lambda candidate: (-round(candidate[0], 9), candidate[1])
        )[:k]
        if not neighbours:
            return None
        return sum(sim**3 * stars for sim, _, stars in neighbours) / sum(
            abs(sim) ** 3 for sim, _, _ in neighbours
        )
