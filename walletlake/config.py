"""Business constants shared by the jobs.

They are the rules the finance team applies to the ledger; each job takes
them as defaults so a caller can override any of them.
"""

# Users whose activity is the company's own (house accounts); removed from
# most customer metrics.
HOUSE_USERS = (1001, 1002, 1003, 1004)

# Only these two house users are left out of the hourly wallet snapshot.
SNAPSHOT_EXCLUDED_USERS = (1001, 1002)

# Fiat currency codes as they appear in the ledger.  MONEY is the Argentine peso.
PESO = "MONEY"
REAL = "BRL"
FIAT = (PESO, REAL)
USD = "USD"

# Ledger transaction types.
PURCHASE = "CRYPTO_PURCHASE"
SALE = "CRYPTO_SALE"
SWAP = "CRYPTO_SWAP"
CARD = "CARD_PAYMENT"
CASHBACK = "CARD_CASHBACK"
INTEREST = "INTEREST_EARNING"
GIFT = "REWARD_ACQUISITION_GIFT"
AUTOSWAP = "AUTOSWAP"
TRADES = (PURCHASE, SALE, SWAP)
TRADES_AND_CARD = (PURCHASE, SALE, SWAP, CARD)

# Money movements that are not trades or card use (transfer-only activity).
TRANSFER_TYPES = (
    "VIRTUAL_DEPOSIT",
    "VIRTUAL_WITHDRAWAL",
    "CASH_IN_CRYPTO",
    "WALLET_TO_EXTERNAL_CRYPTO_WALLET",
    "WALLET_TO_EXTERNAL_WALLET",
    "WALLET_TO_BANK",
    "WALLET_TO_WALLET",
)

# PENDING rows of these types already count as settled volume.
PENDING_SETTLED_TYPES = ("VIRTUAL_WITHDRAWAL", "WALLET_TO_BANK", "WALLET_TO_EXTERNAL_WALLET")

# Default BRL rate (USD per real) for hours with no BRL trade.
BRL_DEFAULT_RATE = 0.2

# Card processor currency codes: 032 pesos, 840 dollars.
CARD_PESO_CODE = "032"
CARD_DOLLAR_CODE = "840"

# Issuer share of the interchange fee, before and from the cut-over day.
INTERCHANGE_SHARE_BEFORE = 0.7
INTERCHANGE_SHARE_AFTER = 0.9
INTERCHANGE_SHARE_CUTOVER = "2022-05-01"
# A fee whose sign is neither '+' nor '-' counts as this multiple of the fee.
INTERCHANGE_UNKNOWN_SIGN_FACTOR = -0.9

# Local time of the business is UTC minus three hours.
LOCAL_OFFSET_HOURS = -3

# Assets counted in the interest ("earn") balance of the user tiers.
EARN_ASSETS = ("USDT", "DAI", "USDC", "BTC", "ETH", "ADA", "SOL", "DOT")

# Tier thresholds in USD: (earn balance, swap volume, sale+purchase volume, card volume).
TIER_THRESHOLDS = (
    (1, 40000, 100000, 60000, None),
    (2, 4000, 20000, 6000, None),
    (3, 1000, 4000, 1500, 90),
)

# Commission factors of the spread calculation: purchases keep 99 % of the
# fiat spent, sales pay out 99.5 % of the proceeds.
SPREAD_BUY_FACTOR = 0.99
SPREAD_SELL_FACTOR = 0.995

# Commission on customers' trades, as a share of their USD value.
PURCHASE_COMMISSION = 0.01
SALE_COMMISSION = 0.005

# Smallest step in which the exchange executes orders, in units of the asset.
LOT_STEPS = {"BTC": "0.00001", "ETH": "0.0001", "UNI": "0.01", "AXS": "0.01", "SOL": "0.01", "ADA": "0.1",
             "SLP": "1", "MANA": "1", "SAND": "1"}
