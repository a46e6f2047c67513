"""Bid calculation from click value and click-through rate (CTR)."""

from dataclasses import dataclass

from slotwise.functions.elementwise import Values, clip
from slotwise.functions.money import CLICK_VALUE

AUCTION_TYPES = ("second_price", "first_price", "vcg")
MIN_BID = 0.01
MAX_PACED_BID = 10.0


@dataclass(frozen=True)
class BidRule:
    """Expected-value bidding: truthful in second-price and VCG auctions, shaded in first-price."""

    click_value: float = CLICK_VALUE
    auction_type: str = "second_price"
    shading: float = 0.7
    min_bid: float = MIN_BID
    max_bid: float = 50.0

    def __post_init__(self) -> None:
        if self.auction_type not in AUCTION_TYPES:
            raise ValueError(
                f"Auction type {self.auction_type!r} is not one of {AUCTION_TYPES}"
            )

    def expected_value(self, ctr: Values) -> Values:
        """Return the expected value of an impression."""
        return ctr * float(self.click_value)

    def unclipped(self, ctr: Values) -> Values:
        """Return the bid before pacing and bid limits are applied."""
        value = self.expected_value(ctr)
        return value * self.shading if self.auction_type == "first_price" else value

    def limited(self, bid: Values) -> Values:
        """Clip a bid to ``[min_bid, max_bid]``."""
        return clip(bid, float(self.min_bid), float(self.max_bid))

    def bid(self, ctr: Values) -> Values:
        """Return the clipped bid for a campaign without pacing."""
        return self.limited(self.unclipped(ctr))


def paced_value_bid(
    click_value: Values,
    ctr: Values,
    multiplier: Values,
    min_bid: float = MIN_BID,
    max_bid: float = MAX_PACED_BID,
) -> Values:
    """Scale the expected value by the pacing multiplier and clip it to the bid limits."""
    return clip(click_value * ctr * multiplier, min_bid, max_bid)
