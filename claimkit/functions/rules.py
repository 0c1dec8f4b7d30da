"""Insurance rules as plain data: field names, spellings, layouts and limits.

These values define what the staging layer accepts.  Callers can pass
their own rules to the generic functions instead.
"""

# The fifteen claim fields in staged (and clean) column order.
CLAIM_FIELDS = (
    "Policy_ID", "Claim_ID", "Age", "Customer_ID", "Gender", "Province",
    "Policy_Type", "Policy_Status", "Claim_Status", "Claim_Date", "Join_Date",
    "Claim_Amount", "Monthly_Income", "Premium_Amount", "Fraud_Flag",
)

# Columns each staging rule applies to.
ID_FIELDS = ("Policy_ID", "Claim_ID")
CATEGORY_FIELDS = ("Policy_Type", "Policy_Status", "Claim_Status")
DATE_FIELDS = ("Claim_Date", "Join_Date")
MONEY_FIELDS = ("Claim_Amount", "Monthly_Income", "Premium_Amount")

# Label given to a blank customer id.
UNKNOWN_CUSTOMER = "Unknown Customer"
# Label given to a missing category, province, gender or fraud flag.
UNKNOWN = "Unknown"

# Gender spellings, compared upper-cased after trimming spaces.
GENDER_ALIASES = {
    "MALE": "Male", "M": "Male",
    "FEMALE": "Female", "F": "Female",
}

# Province spellings, compared lower-cased after trimming spaces.
# Northern Cape has no entry, so its spellings fall through to title case.
PROVINCE_ALIASES = {
    "western cape": "Western Cape", "wc": "Western Cape",
    "eastern cape": "Eastern Cape", "ec": "Eastern Cape",
    "free state": "Free State", "fs": "Free State",
    "gauteng": "Gauteng", "gp": "Gauteng",
    "kwazulu-natal": "KwaZulu-Natal", "kwazulu natal": "KwaZulu-Natal", "kzn": "KwaZulu-Natal",
    "limpopo": "Limpopo", "lp": "Limpopo",
    "mpumalanga": "Mpumalanga", "mp": "Mpumalanga",
    "north west": "North West", "nw": "North West",
}

# Standardised labels that claims are expected to carry.  Staging keeps other
# text as written; models treat it as one label of its own.
LISTED = {
    "Gender": ("Male", "Female", "Unknown"),
    "Province": ("Western Cape", "Eastern Cape", "Northern Cape", "Free State", "Gauteng", "KwaZulu-Natal",
                 "Limpopo", "Mpumalanga", "North West", "Unknown"),
    "Policy_Type": ("Health", "Life", "Home", "Property", "Motor Vehicle", "Funeral", "Unknown"),
    "Policy_Status": ("Active", "Lapsed", "Cancelled", "Canceled", "Suspended", "Unknown"),
    "Claim_Status": ("Approved", "Rejected", "Declined", "Pending", "Under Review", "Unknown"),
}

# Fraud flag spellings, compared lower-cased after trimming spaces.
FRAUD_FLAG_ALIASES = {
    "yes": "Yes", "y": "Yes", "1": "Yes",
    "no": "No", "n": "No", "0": "No",
}

# Month names in dates, compared lower-cased.
MONTHS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
}

# Accepted date layouts: (whole-text shape, Spark datetime pattern).
# Anything that does not match one shape exactly is not a date.  Each shape
# fixes where year, month and day stand.
DATE_LAYOUTS = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z", "dd-MMM-yyyy"),
)

# Characters deleted from an amount before it is read: thousands commas and
# the capital rand symbol.  A comma is never a decimal point.
MONEY_STRIP = ",R"

# Valid ages, inclusive.
MIN_AGE = 18
MAX_AGE = 100

# Age bands for demographic and risk reports: (label, low, high), inclusive.
AGE_BANDS = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-45", 35, 45),
    ("46-55", 46, 55),
    ("56-65", 56, 65),
    ("66-100", 66, 100),
)

# Dashboard reporting period (inclusive claim dates).
PERIOD_START = "2024-01-01"
PERIOD_END = "2025-12-31"

# Labels that reports treat as approved and as fraud.
APPROVED = "Approved"
FRAUD = "Yes"
