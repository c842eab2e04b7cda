"""Finance document cleaners, payroll balance and finance dimensions on made-up rows.

Company names, tax ids and e-mails below are invented for the tests.
"""

import datetime as dt
from brasa.plans import marketing

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PAYROLL = "id_pagamento string, id_funcionario string, mes_referencia string, salario_bruto string, descontos string, bonus string, salario_liquido string, data_pagamento string, status string"


def test_segment_name(spark):
    raw = spark.createDataFrame([(1, "Segmento: Alto Valor/VIP", "Clientes", "gasto")], "id_segmento bigint, nome string, descricao string, criterio string")
    assert marketing.silver_segment(raw, RUN).first().nome == "alto_valor_vip"
