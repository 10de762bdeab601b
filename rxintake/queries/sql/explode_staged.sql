WITH sessions AS (
    SELECT
        operation,
        patient,
        parsed.unsigned.header.messageID AS messageID,
        parsed.unsigned.eventFolder.events.event AS visit
    FROM staged_messages
),
prescribed AS (
    SELECT *, unnest(visit.dispensedForSamePrescription.product) AS product FROM sessions
),
over_the_counter AS (
    SELECT *, visit.dispensedWithoutPrescription.product AS product FROM sessions
)
SELECT
    operation,
    patient,
    messageID,
    visit.id AS sessionID,
    visit.PharmacyID.nihiiPharmacyNumber,
    product.dispensationGUID,
    product.cnk,
    product.dispensation.numberOfUnits,
    true AS dispensedWithPrescription,
    visit.dispensedForSamePrescription.hcparty.name AS hcparty_name,
    NULL::VARCHAR AS lotNumber
FROM prescribed
WHERE product IS NOT NULL
UNION ALL
SELECT
    operation,
    patient,
    messageID,
    visit.id,
    visit.PharmacyID.nihiiPharmacyNumber,
    product.dispensationGUID,
    product.cnk,
    product.dispensation.numberOfUnits,
    false,
    NULL,
    product.lotNumber
FROM over_the_counter
WHERE product IS NOT NULL
