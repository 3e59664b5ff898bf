"""Column lists, declared schemas and business thresholds shared by all jobs.

Columns keep the publisher's French names; the README has a glossary.
"""

# Position of a row in the published file. "First" always means the lowest position.
ROW_NO = "row_no"
MONTHS_LEFT = "dureeRestanteMois"
DEPARTMENT = "acheteur_departement_nom"

# Columns of the clean table, in output order.
CLEAN_COLUMNS = (
    "uid",
    "objet",
    "montant",
    "codeCPV",
    "nature",
    "procedure",
    "dureeMois",
    "dureeRestanteMois",
    "offresRecues",
    "dateNotification",
    "acheteur_nom",
    "acheteur_categorie",
    "acheteur_departement_code",
    "acheteur_departement_nom",
    "acheteur_region_nom",
    "titulaire_nom",
    "titulaire_categorie",
    "titulaire_departement_nom",
    "donneesActuelles",
)

# Columns of the opportunities table, in output order, with their types.
OPPORTUNITY_FIELDS = {
    "uid": "string",
    "objet": "string",
    "montant": "double",
    "codeCPV": "string",
    "nature": "string",
    "dureeRestanteMois": "double",
    "dateNotification": "date",
    "acheteur_nom": "string",
    "acheteur_departement_nom": "string",
    "acheteur_region_nom": "string",
    "titulaire_categorie": "string",
}
OPPORTUNITY_COLUMNS = tuple(OPPORTUNITY_FIELDS)

DATE_COLUMNS = ("dateNotification", "datePublicationDonnees")

# A snapshot missing any of these columns fails validation; all others are optional.
CLEANING_REQUIRED_COLUMNS = (
    "uid",
    "donneesActuelles",
    "objet",
    "montant",
    "dateNotification",
)
REFRESH_REQUIRED_COLUMNS = (*CLEANING_REQUIRED_COLUMNS, "nature", "dureeRestanteMois")

# Valid range for amounts in euros (inclusive).
MIN_AMOUNT = 1.0
MAX_AMOUNT = 1e9

# Epoch dates that spreadsheet exports write in place of a null date.
PLACEHOLDER_DATES = ("1899-12-31", "1900-01-01", "1970-01-01")

# A contract is an opportunity once it has at most this many months left.
HORIZON_MONTHS = 12

# Size category of small and medium-sized enterprises (SMEs).
SMALL_FIRM = "PME"

# Display label for each contract type, keyed by its lowercase, unaccented spelling.
CONTRACT_TYPE_LABELS = {
    "marche": "Marché",
    "accord-cadre": "Accord-cadre",
    "accord cadre": "Accord-cadre",
    "marche subsequent": "Marché subséquent",
    "marche de partenariat": "Marché de partenariat",
    "marche de defense ou de securite": "Marché de défense ou de sécurité",
    "concession de service public": "Concession de service public",
}

RUN_SUMMARY_SCHEMA = """
    date_maj string, lignes_brutes bigint, marches_propres bigint, opportunites_12_mois bigint,
    date_marche_plus_recent string
"""

# One message per contract, version and holder. Amounts and months left arrive as strings.
FEED_SCHEMA = """
    message_id bigint, published_at timestamp_ntz, delivered_at timestamp_ntz,
    uid string, modification_id int, objet string, montant string, codeCPV string, nature string,
    procedure string, dureeMois double, dureeRestanteMois string, offresRecues bigint,
    dateNotification string, acheteur_id string, acheteur_nom string, acheteur_categorie string,
    acheteur_departement_code string, acheteur_departement_nom string, acheteur_region_nom string,
    titulaire_id string, titulaire_nom string, titulaire_categorie string,
    titulaire_departement_nom string, donneesActuelles boolean
"""
