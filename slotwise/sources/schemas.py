"""Explicit schemas for sources that are not self-describing: JSON Lines files and streams."""

SCHEMAS = {
    "businesses": """
        business_id string, business_name string, city string, latitude double,
        longitude double, stars double, review_count int, is_open int, categories string,
        attributes map<string, string>
    """,
    "reviews": """
        review_id string, user_id string, business_id string, stars double,
        review_date string, review_text string
    """,
    "site_users": "user_id string, screen_name string, member_since string",
    "ad_impressions": """
        impression_id bigint, shown_at timestamp_ntz, logged_at timestamp_ntz, user_id string,
        business_id string, campaign_id string, restaurant_city string,
        restaurant_cuisine string, campaign_city string, campaign_cuisine string,
        time_of_day string, day_of_week string, ad_position int, bid_amount double,
        norm_rating double, price_distance double, cuisine_match int, is_evening int,
        is_weekend int, click int, split string
    """,
    "scored_impressions": """
        impression_id bigint, shown_at timestamp_ntz, user_id string, campaign_id string,
        restaurant_cuisine string, campaign_city string, ad_position int, bid_amount double,
        split string, click int, y_prob double
    """,
    "ad_requests": """
        request_id bigint, requested_at timestamp_ntz, user_id string,
        user_profile struct<cuisine: int, city: int>,
        page_context struct<city: int, time_of_day: int, ad_position: int>,
        candidates array<struct<
            restaurant_id: string, business_id: string, campaign_id: string, bid: double,
            bid_amount: double, cuisine: int, city: int, norm_rating: double, cuisine_match: int
        >>
    """,
}
