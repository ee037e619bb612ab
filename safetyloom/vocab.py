"""Fixed vocabularies of the drug-safety domain.

These values are the stored spellings that reports, cleaning and matching
compare against; they must equal the values the source systems write.
"""

# Severity levels from mildest to most severe; their position is the rank.
SEVERITY_LEVELS = ["mild", "moderate", "severe", "life-threatening"]

# Severities that make an event "serious".
SERIOUS_SEVERITIES = ["severe", "life-threatening"]

# Outcome codes of an adverse-event report.
OUTCOMES = ["recovered", "recovering", "not_recovered", "fatal", "unknown"]

FATAL_OUTCOME = "fatal"

# Reporter types of an adverse-event report.
REPORTER_TYPES = ["physician", "pharmacist", "nurse", "patient", "other_health_professional"]

# Prescription frequencies.
FREQUENCIES = ["once_daily", "twice_daily", "three_times_daily", "as_needed"]

# Stored country codes of the patient table.
COUNTRIES = ["US", "UK", "Germany", "France", "Japan", "India", "Brazil", "Canada",
             "Australia", "South_Korea"]

# Stored gender codes.
GENDERS = ["M", "F"]

# Free-form spellings (already normalised: lower case, underscores) that map
# to a stored code.
COUNTRY_ALIASES = {"united_states": "US", "united_kingdom": "UK"}
GENDER_ALIASES = {"male": "M", "female": "F"}

# The 30 pre-existing condition names as stored (lower case, underscores).
CONDITION_NAMES = [
    "type_2_diabetes", "essential_hypertension", "hyperlipidemia", "coronary_artery_disease",
    "heart_failure", "atrial_fibrillation", "chronic_kidney_disease", "copd", "asthma",
    "major_depression", "generalized_anxiety", "osteoarthritis", "rheumatoid_arthritis",
    "hypothyroidism", "gerd", "obesity", "chronic_liver_disease", "epilepsy",
    "parkinsons_disease", "multiple_sclerosis", "migraine", "gout", "osteoporosis",
    "peripheral_artery_disease", "sleep_apnea", "psoriasis", "allergic_rhinitis",
    "anemia_of_chronic_disease", "benign_prostatic_hyperplasia", "c_difficile_history",
]
