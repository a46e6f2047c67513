"""The order-dependent jobs as plain loops over all rows, to check the distributed versions."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator


def group_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def clip(value: float, low: float, high: float) -> float:
    return min(max(value, low), high)


def pairwise_auc(rows: Iterable[dict], score: str) -> float | None:
    """The AUC by counting, for each clicked row, the unclicked ones below it and level with it."""
    classes = group_by(rows, lambda row: row["click"])
    misses = sorted(row[score] for row in classes[0])
    hits = [row[score] for row in classes[1]]
    beaten = (
        sum(bisect_left(misses, hit) + bisect_right(misses, hit) for hit in hits) / 2
    )
    return beaten / (len(hits) * len(misses)) if hits and misses else None


def _eligible_by_request(bids: Iterable[dict]) -> dict[object, list[dict]]:
    ads = {
        (row["request_id"], row["list_index"]): row
        | {"score": row["bid"] * row["predicted_ctr"]}
        for row in bids
        if row["bid"] is not None and (row["predicted_ctr"] or 0) > 0
    }
    ranked = sorted(
        ads.values(), key=lambda ad: (-ad["score"], ad["bid"], ad["list_index"])
    )
    return group_by(ranked, lambda ad: ad["request_id"])


def reference_daily_auctions(
    bids: list[dict], campaigns: list[dict]
) -> Iterator[tuple]:
    budgets = {row["campaign_id"]: row["remaining_budget"] for row in campaigns}
    requests = _eligible_by_request(bids)
    spent = defaultdict(float)
    day_of = {
        request: min(row["requested_at"] for row in rows).date()
        for request, rows in group_by(bids, lambda row: row["request_id"]).items()
    }

    def takes_part(campaign: str) -> bool:
        return (
            budgets.get(campaign) is None or budgets[campaign] - spent[campaign] > 1e-7
        )

    for day in sorted(set(day_of.values())):
        prices = defaultdict(list)
        for request in (request for request in day_of if day_of[request] == day):
            winners = [ad for ad in requests[request] if takes_part(ad["campaign_id"])][
                :3
            ]
            for ad, follower in zip(winners, [*winners[1:], None]):
                asked = (
                    follower["score"] / ad["predicted_ctr"] + 0.01 if follower else 0.1
                )
                prices[ad["campaign_id"]].append(min(ad["bid"], asked))
        for campaign, paid in prices.items():
            spent[campaign] += sum(paid)
            yield day, campaign, len(paid), sum(paid), spent[campaign], not takes_part(
                campaign
            )


def reference_paced_bids(
    scored: list[dict], campaigns: list[dict], periods: int = 10
) -> Iterator[tuple]:
    usable = [row for row in scored if None not in (row["y_prob"], row["bid_amount"])]
    usable.sort(key=lambda row: (row["shown_at"], row["impression_id"]))
    by_campaign = group_by(usable, lambda row: row["campaign_id"])
    for campaign in (row for row in campaigns if (row["trial_budget"] or 0) > 0):
        rows = by_campaign[campaign["campaign_id"]]
        left = campaign["trial_budget"]
        size = max(len(rows) // periods, 1)
        target = left / periods
        multiplier, errors = 1.0, [0.0]
        for period, start in enumerate(range(0, len(rows), size)):
            left_at_start = max(left, 0.0)
            planned = 0.0
            paid = 0.0
            for row in rows[start : start + size]:
                raw = 5 * row["y_prob"] * multiplier
                planned += raw
                bid = (
                    0.01
                    if period and planned > left_at_start + 1e-7
                    else clip(raw, 0.01, 50.0)
                )
                won = min(bid, left) + 1e-7 >= row["bid_amount"]
                cost = row["bid_amount"] if won else 0.0
                left, paid = left - cost, paid + cost
                yield row["impression_id"], row[
                    "campaign_id"
                ], period, multiplier, bid, won, cost
            errors.append(target - paid)
            push = (
                0.5 * errors[-1] + 0.1 * sum(errors) + 0.05 * (errors[-1] - errors[-2])
            )
            multiplier = clip(multiplier + push / target, 0.1, 3.0)


def reference_backtest(bids: list[dict], campaigns: list[dict]) -> Iterator[tuple]:
    requests = _eligible_by_request(bids)
    for campaign in (row for row in campaigns if (row["daily_budget"] or 0) > 0):
        name, budget = campaign["campaign_id"], campaign["daily_budget"]
        value = (
            5.0 if campaign["value_per_click"] is None else campaign["value_per_click"]
        )
        chances = [
            min(own, key=lambda ad: ad["list_index"])
            | {"rival": next((ad for ad in ads if ad["campaign_id"] != name), None)}
            for ads in requests.values()
            if (own := [ad for ad in ads if ad["campaign_id"] == name])
        ]
        chances.sort(key=lambda ad: (ad["requested_at"], ad["request_id"]))
        for day, of_day in group_by(
            chances, lambda ad: ad["requested_at"].date()
        ).items():
            hours = group_by(of_day, lambda ad: ad["requested_at"].hour)
            multiplier, spent = 1.0, 0.0
            for hour in range(24):
                wins, paid, clicks = 0, 0.0, 0.0
                for chance in hours[hour]:
                    rate = chance["predicted_ctr"]
                    rival = chance["rival"]
                    bid = clip(value * rate * multiplier, 0.01, 10.0)
                    if rival and (bid * rate, -bid) < (rival["score"], -rival["bid"]):
                        continue
                    price = min(bid, rival["score"] / rate + 0.01 if rival else 0.1)
                    if spent + paid + price <= budget + 1e-7:
                        wins = wins + 1
                        paid = paid + price
                        clicks = clicks + rate
                spent += paid
                ratio = max(budget - spent, 0) / max(1 - (hour + 1) / 24, 1e-6) / budget
                multiplier = clip(multiplier * (0.7 + 0.3 * ratio), 0.1, 3.0)
                yield name, day, hour, len(
                    hours[hour]
                ), wins, paid, clicks, spent, multiplier
