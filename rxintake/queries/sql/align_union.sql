WITH prescribed AS (
    SELECT
        *,
        product.description.magistralPreparation.compound AS compounds,
        product.pharmaceuticalCare AS care
    FROM staged_rx
),
over_the_counter AS (
    SELECT
        *,
        product.description.magistralPreparation.compound AS compound,
        product.pharmaceuticalCare AS care
    FROM staged_otc
)
SELECT
    true AS dispensedWithPrescription,
    messageid,
    sessionid,
    dispensationguid,
    product.cnk,
    NULL::VARCHAR AS lotNumber,
    product.dispensation.numberOfUnits,
    product.dispensation.reimbursed,
    hcparty.name AS hcparty_name,
    len(compounds)::INTEGER AS n_compounds,
    len(care)::INTEGER AS n_care,
    NULL::INTEGER AS n_metadata,
    compounds[1].quantity.decimal AS first_decimal,
    compounds[1].quantity.unit AS first_unit,
    coalesce(len([1 FOR item IN care IF item.drugRelatedProblem IS NOT NULL]), 0)::INTEGER
        AS n_problems,
    care[1].drugRelatedProblem.code AS first_problem
FROM prescribed
UNION ALL
SELECT
    false,
    messageid,
    sessionid,
    dispensationguid,
    product.cnk,
    product.lotNumber,
    product.dispensation.numberOfUnits,
    NULL,
    NULL,
    CASE WHEN compound IS NOT NULL THEN 1 END,
    CASE WHEN care IS NOT NULL THEN 1 END,
    len(metadatalist.metaData)::INTEGER,
    compound.quantity.decimal,
    NULL,
    coalesce(len(care.drugRelatedProblem), 0)::INTEGER,
    care.drugRelatedProblem[1].code
FROM over_the_counter
