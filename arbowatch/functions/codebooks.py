"""Codebooks of the notification form: code to Portuguese label.

The labels are output values and are kept exactly, with precomposed accents.
An unlisted code, or null, decodes to null.
"""

from __future__ import annotations

from arbowatch.functions import literal

# Pregnancy (gestational age).
PREGNANCY = (
    ("1", "1ºTrimestre"), ("2", "2ºTrimestre"), ("3", "3ºTrimestre"),
    ("4", "Idade gestacional Ignorada"), ("5", "Não"), ("6", "Não se aplica"),
    ("9", "Ignorado"),
)
# Final classification.
CLASSIFICATION = (("1", "Confirmado"), ("2", "Descartado"), ("8", "8"))
# Confirmation criterion.
CRITERION = (("1", "Laboratorial"), ("2", "Clínico-Epidemiológico"))
# Race or colour.
RACE = (
    ("1", "Branca"), ("2", "Preta"), ("3", "Amarela"), ("4", "Parda"),
    ("5", "Indígena"), ("9", "Ignorado"),
)
# Locally acquired (autochthonous) case.
AUTOCHTHONY = (("1", "Sim"), ("2", "Não"), ("3", "Indeterminado"))
# Outcome.
OUTCOME = (
    ("1", "Cura"), ("2", "Óbito pelo agravo notificado"),
    ("3", "Óbito por outras causas"), ("9", "Ignorado"),
)

# Coded field of the extract, codebook, and the name of its label column.
CASE_CODEBOOKS = (
    ("cs_gestant", PREGNANCY, "gestation_label"),
    ("classi_fin", CLASSIFICATION, "classification_label"),
    ("criterio", CRITERION, "criterion_label"),
    ("cs_raca", RACE, "race_label"),
    ("tpautocto", AUTOCHTHONY, "autochthony_label"),
    ("evolucao", OUTCOME, "outcome_label"),
)

# Pregnancy labels that mean the person is pregnant.
PREGNANT_LABELS = ("1ºTrimestre", "2ºTrimestre", "3ºTrimestre", "Idade gestacional Ignorada")
# Outcome label of a death caused by the notified disease.
DEATH_BY_DISEASE = "Óbito pelo agravo notificado"
# Outcome labels that mean a death.
DEATH_LABELS = ("Óbito pelo agravo notificado", "Óbito por outras causas")


def decode(code: str, codebook) -> str:
    """Label of ``code`` in ``codebook``; null when unlisted or null."""
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in codebook)
    return f"map({entries})[{code}]"


def is_valid_code(code: str, codebook) -> str:
    """True when ``code`` is listed in ``codebook`` (null for a null code)."""
    return f"({code} IN ({', '.join(literal(k) for k, _ in codebook)}))"


def in_labels(label: str, labels) -> str:
    """True when ``label`` is one of ``labels``, never null."""
    return f"coalesce({label} IN ({', '.join(literal(v) for v in labels)}), FALSE)"
