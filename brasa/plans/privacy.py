"""Personal-data treatment: finance-style tax-id handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.documents import PERSONAL_TAX_ID_DIGITS, digits_only, mask_middle, tax_id_format, tax_id_valid


def staff_tax_id_masking(employee_raw: DataFrame) -> DataFrame:
    """Digits-only tax id (empty becomes NULL), its validity, punctuated form and five-star mask.

    The raw document is not returned.
    """
    digits = digits_only("cpf")
    cpf = F.when(digits != "", digits)
    return employee_raw.select("id", cpf.alias("cpf")).select(
        "id",
        "cpf",
        tax_id_valid("cpf", PERSONAL_TAX_ID_DIGITS).alias("cpf_valido"),
        F.when(F.length("cpf") == PERSONAL_TAX_ID_DIGITS, tax_id_format("cpf")).alias("cpf_formatado"),
        mask_middle("cpf", 3, 2, 5).alias("cpf_mascarado"),
    )
