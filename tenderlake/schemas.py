"""Published column layouts of the publisher's CSV releases.

The contract (lot) files carry 61 text columns in this order, names in the
publisher's case. Winner files carry six. Both are read as text only.
"""

from pyspark.sql import types as T

# The 61 contract columns exactly as the publisher names and orders them.
CONTRACT_COLUMNS = [
    "cig", "cig_accordo_quadro", "numero_gara", "oggetto_gara",
    "importo_complessivo_gara", "n_lotti_componenti", "oggetto_lotto",
    "importo_lotto", "oggetto_principale_contratto", "stato", "settore",
    "luogo_istat", "provincia", "data_pubblicazione", "data_scadenza_offerta",
    "cod_tipo_scelta_contraente", "tipo_scelta_contraente",
    "cod_modalita_realizzazione", "modalita_realizzazione", "codice_ausa",
    "cf_amministrazione_appaltante", "denominazione_amministrazione_appaltante",
    "sezione_regionale", "id_centro_costo", "denominazione_centro_costo",
    "anno_pubblicazione", "mese_pubblicazione", "cod_cpv", "descrizione_cpv",
    "flag_prevalente", "COD_MOTIVO_CANCELLAZIONE", "MOTIVO_CANCELLAZIONE",
    "DATA_CANCELLAZIONE", "DATA_ULTIMO_PERFEZIONAMENTO",
    "COD_MODALITA_INDIZIONE_SPECIALI", "MODALITA_INDIZIONE_SPECIALI",
    "COD_MODALITA_INDIZIONE_SERVIZI", "MODALITA_INDIZIONE_SERVIZI",
    "DURATA_PREVISTA", "COD_STRUMENTO_SVOLGIMENTO", "STRUMENTO_SVOLGIMENTO",
    "FLAG_URGENZA", "COD_MOTIVO_URGENZA", "MOTIVO_URGENZA", "FLAG_DELEGA",
    "FUNZIONI_DELEGATE", "CF_SA_DELEGANTE", "DENOMINAZIONE_SA_DELEGANTE",
    "CF_SA_DELEGATA", "DENOMINAZIONE_SA_DELEGATA", "IMPORTO_SICUREZZA",
    "TIPO_APPALTO_RISERVATO", "CUI_PROGRAMMA", "FLAG_PREV_RIPETIZIONI",
    "COD_IPOTESI_COLLEGAMENTO", "IPOTESI_COLLEGAMENTO", "CIG_COLLEGAMENTO",
    "COD_ESITO", "ESITO", "DATA_COMUNICAZIONE_ESITO", "FLAG_PNRR_PNC",
]

# The six winner columns in the publisher's order.
WINNER_COLUMNS = [
    "cig", "ruolo", "codice_fiscale", "denominazione", "tipo_soggetto",
    "id_aggiudicazione",
]

# Authority code columns: the contracting authority, the delegating and the
# delegated authority.
AUTHORITY_CODE_COLUMNS = [
    "cf_amministrazione_appaltante", "CF_SA_DELEGANTE", "CF_SA_DELEGATA",
]


def text_schema(columns, extra=("src",)):
    """All-text schema for raw rows: every published value stays a string."""
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in list(columns) + list(extra)]
    )


CONTRACT_ROW_SCHEMA = text_schema(CONTRACT_COLUMNS)
WINNER_ROW_SCHEMA = text_schema(WINNER_COLUMNS)

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("sha256", T.StringType(), True),
    T.StructField("bytes", T.LongType(), True),
    T.StructField("fetched_at", T.StringType(), True),
    T.StructField("last_modified", T.StringType(), True),
])
