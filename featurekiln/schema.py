"""Column roles of the listing feed and the shape of the feature table.

The feature job is driven by this declaration instead of by column names
scattered through the code: money pairs, categories, code lists with their
widths, bounds and the label.  Callers with another feed pass their own
``ListingRoles``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight money amounts and the currency-code column of each, in feed order.
MONEY_PAIRS: tuple[tuple[str, str], ...] = (
    ("financial_prix_net_vendeur", "id_ISO_4217_FinancialPrixNetVendeur"),
    ("financial_realtor_fees", "id_ISO_4217_FinancialRealtorFees"),
    ("provided_total_price", "id_ISO_4217_provided_total_price"),
    ("financial_seller_realtor_fees", "id_ISO_4217_FinancialSellerRealtorFees"),
    ("financial_buyer_realtor_fees", "id_ISO_4217_FinancialBuyerRealtorFees"),
    ("selling_price_excl", "id_ISO_4217_SellingPriceExcl"),
    ("financial_key_money", "id_ISO_4217_FinancialKeyMoney"),
    ("rent_range_high", "id_ISO_4217_rent_range_high"),
)

# Category columns replaced by their frequency rank.
CATEGORY_COLUMNS: tuple[str, ...] = ("id_ISO_3166_1", "mandate_origin")

# Range-coded lists and their widths (codes 0 .. width - 1).
RANGE_LISTS: dict[str, int] = {
    "bien_list_lois": 20,
    "list_security": 12,
    "list_proximities": 79,
    "list_views": 15,
    "list_rooms": 80,
}

# The list whose slots follow the equipment vocabulary resource.
VOCABULARY_LIST = "list_equipment"

# Upper bounds whose +Infinity is capped at 3 x finite max + 1.
CAPPED_BOUNDS: tuple[str, ...] = (
    "surf_max",
    "surf_terrain_max",
    "right_to_the_lease_plus_key_money_max",
    "surf_rdc_max",
    "surf_vente_max",
)
CAP_FALLBACK = 3000.0

# Lower bound whose -Infinity becomes -1.
LOWER_BOUND = "total_price_min"

LABEL_COLUMN = "response_value"
RESPONSE_COLUMN = "response"
ACCEPTED_LABELS: dict[str, int] = {"interested": 1, "not_interested": 0}

# Output name of list_rooms in the feature table.
RENAMES: dict[str, str] = {"list_rooms": "room_list"}

VOCABULARY_RESOURCE = "equipment_type_array.csv"
SPARSE_ATTRIBUTE_RESOURCE = "value_sparse_attribute.txt"
SPARSE_COMPONENTS = 5

LISTING_DDL = (
    "listing_key bigint, batch_id bigint, received_at timestamp, updated_at timestamp, "
    "agency_id bigint, financial_prix_net_vendeur string, id_ISO_4217_FinancialPrixNetVendeur string, "
    "financial_realtor_fees string, id_ISO_4217_FinancialRealtorFees string, "
    "provided_total_price string, id_ISO_4217_provided_total_price string, "
    "financial_seller_realtor_fees string, id_ISO_4217_FinancialSellerRealtorFees string, "
    "financial_buyer_realtor_fees string, id_ISO_4217_FinancialBuyerRealtorFees string, "
    "selling_price_excl string, id_ISO_4217_SellingPriceExcl string, "
    "financial_key_money string, id_ISO_4217_FinancialKeyMoney string, "
    "rent_range_high string, id_ISO_4217_rent_range_high string, response_value string, "
    "total_price_min double, id_ISO_3166_1 string, mandate_origin string, bien_list_lois string, "
    "list_security string, list_proximities string, list_views string, list_equipment string, "
    "surf_max double, surf_terrain_max double, right_to_the_lease_plus_key_money_max double, "
    "surf_rdc_max double, surf_vente_max double, list_rooms string, nb_parking int, nb_cellars int, "
    "garden_m2 double, terrace_m2 double, pool_m2 double, balcony_m2 double, sea_distance_m int, "
    "has_lift boolean, bedrooms int, floor_text string, description string"
)


@dataclass(frozen=True)
class ListingRoles:
    """Which column plays which role in the feature job."""

    money_pairs: tuple[tuple[str, str], ...] = MONEY_PAIRS
    categories: tuple[str, ...] = CATEGORY_COLUMNS
    range_lists: dict[str, int] = field(default_factory=lambda: dict(RANGE_LISTS))
    vocabulary_list: str = VOCABULARY_LIST
    capped_bounds: tuple[str, ...] = CAPPED_BOUNDS
    cap_fallback: float = CAP_FALLBACK
    lower_bound: str = LOWER_BOUND
    label: str = LABEL_COLUMN
    renames: dict[str, str] = field(default_factory=lambda: dict(RENAMES))
    sparse_components: int = SPARSE_COMPONENTS

    @property
    def list_columns(self) -> tuple[str, ...]:
        """All code-list columns in feed order of the encoder."""
        return (*self.range_lists, self.vocabulary_list)

    def output_name(self, column: str) -> str:
        return self.renames.get(column, column)


DEFAULT_ROLES = ListingRoles()
