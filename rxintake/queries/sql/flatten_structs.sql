WITH parts AS (
    SELECT
        *,
        product.description.magistralPreparation AS preparation,
        product.dispensation.administrationInstructions AS instructions
    FROM staged_rx
)
SELECT
    dispensationguid,
    hcparty.address.city AS hcparty_address_city,
    hcparty.address.street AS hcparty_address_street,
    hcparty.address.zip AS hcparty_address_zip,
    len(hcparty.id)::INTEGER AS hcparty_id,
    hcparty.name AS hcparty_name,
    hcparty.telecom._VALUE AS hcparty_telecom__VALUE,
    hcparty.telecom._kind AS hcparty_telecom__kind,
    len(hcparty.type)::INTEGER AS hcparty_type,
    messagecreatedate,
    messageid,
    nihiipharmacynumber,
    operation,
    patient,
    product.cnk AS product_cnk,
    len(preparation.compound)::INTEGER AS product_description_magistralPreparation_compound,
    preparation.galenicForm AS product_description_magistralPreparation_galenicForm,
    preparation.text AS product_description_magistralPreparation_text,
    product.description.productName AS product_description_productName,
    product.dispensationGUID AS product_dispensationGUID,
    len(instructions.dayperiod)::INTEGER
        AS product_dispensation_administrationInstructions_dayperiod,
    instructions.site AS product_dispensation_administrationInstructions_site,
    instructions.text AS product_dispensation_administrationInstructions_text,
    product.dispensation.numberOfUnits AS product_dispensation_numberOfUnits,
    product.dispensation.price._VALUE AS product_dispensation_price__VALUE,
    product.dispensation.price._currency AS product_dispensation_price__currency,
    product.dispensation.reimbursed AS product_dispensation_reimbursed,
    len(product.pharmaceuticalCare)::INTEGER AS product_pharmaceuticalCare,
    sessiondatetime,
    sessionid
FROM parts
