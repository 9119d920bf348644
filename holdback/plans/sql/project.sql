SELECT account AS CUENTA, company_id AS CODIGO_EMPRESA, amount AS VALOR, period AS PERIODO,
       chart_id AS ETCT
FROM movements
