"""Series ids and output names of the preset analyses.

The composite strain index uses two daily "backbone" series, whose reporting dates form
the date spine, and one quarterly series that is carried forward over that spine.
"""

# Backbone series of the composite index: daily prime lending rate and daily
# 90-day average funding rate.
BACKBONE_IDS = ("PRIME_D", "FUND90_D")
# Quarterly card delinquency rate, forward-filled over the backbone dates.
FILLED_ID = "CARDDLQ_Q"
# The paired view: delinquency rate next to the prime rate.
PAIR_FIRST_ID = "CARDDLQ_Q"
PAIR_SECOND_ID = "PRIME_D"
PAIR_FIRST_NAME = "credit_card_default_rate"
PAIR_SECOND_NAME = "bank_prime_rate"
# A general pair of two other stored series (monthly price index, quarterly output).
GENERAL_PAIR_IDS = ("CPINDEX_M", "RGDP_Q")

# Names under which the two analyses are published as SQL views.
INDEX_VIEW = "vw_systemic_strain_zscore"
PAIR_VIEW = "vw_systemic_financial_strain"

# Fact table contract: id length and value type.
MAX_ID_LENGTH = 20
VALUE_TYPE = "decimal(12,4)"

# Retry rule of the fetch client.
MAX_ATTEMPTS = 3
BASE_DELAY_SECONDS = 2

# The longest lead, in quarters, at which a series is held against the delinquency rate.
MAX_LEAD = 8
