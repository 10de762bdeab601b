WITH parts AS (
    SELECT
        *,
        product.description.magistralPreparation AS preparation,
        product.dispensation.administrationInstructions AS instructions
    FROM staged_rx
)
SELECT
    messageid,
    sessionid,
    dispensationguid,
    product.cnk,
    len(preparation.compound)::INTEGER AS compound,
    preparation.galenicForm,
    preparation.text AS product_description_magistralPreparation_text,
    product.description.productName,
    len(instructions.dayperiod)::INTEGER AS dayperiod,
    CASE WHEN instructions.site IS NOT NULL THEN 1 END AS site,
    instructions.text AS product_dispensation_administrationInstructions_text,
    product.dispensation.numberOfUnits,
    product.dispensation.price._VALUE AS "VALUE",
    product.dispensation.price._currency AS currency,
    product.dispensation.reimbursed,
    len(product.pharmaceuticalCare)::INTEGER AS pharmaceuticalCare
FROM parts
