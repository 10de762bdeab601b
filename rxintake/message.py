"""The dispensing message schema and the column names shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Identifies a dispensed product across the messages that create, update and delete it.
GUID = "dispensationGUID"

# Composite key of a dispensation. Comparisons are null-safe.
DISPENSATION_KEY = ("messageID", "sessionID", GUID)

# The order in which dispensations arrived: by envelope, then by position in the message.
ARRIVAL_ORDER = ("envelope_id", "position")

# The field that holds an element's text content when the element also has attributes.
TEXT_FIELD = "_VALUE"

# Elements that the message format allows more than once, as paths joined by '_'.
REPEATABLE_PATHS = frozenset(
    {
        "max-Patient_identification_name",
        "max-Patient_contact_address",
        "max-Patient_contact_telecom",
        "max-Patient_entourage_contactPerson",
        "max-Patient_entourage_contactPerson_name",
        "max-Patient_entourage_contactPerson_telecom",
        "max-Patient_careProviders_hcparty",
        "max-Patient_careProviders_hcparty_id",
        "max-Patient_careProviders_hcparty_type",
        "max-Patient_careProviders_hcparty_name",
        "max-Patient_careProviders_hcparty_adress",
        "max-Patient_careProviders_hcparty_telecom",
        "max-Patient_physiology_chronicPathologies_disease",
        "max-Patient_physiology_chronicPathologies_allergy",
        "max-Patient_physiology_chronicPathologies_homeOxygenTherapy",
        "hcparty_id",
        "hcparty_type",
        "hcparty_name",
        "hcparty_address",
        "hcparty_telecom",
        "product_description_magistralPreparation_compound",
        "product_dispensation_administrationInstructions_site",
        "product_dispensation_administrationInstructions_dayperiod",
        "product_pharmaceuticalCare",
        "product_pharmaceuticalCare_productInformation",
        "product_pharmaceuticalCare_drugRelatedProblem",
        "product_pharmaceuticalCare_drugRelatedProblem_cause",
        "product_pharmaceuticalCare_drugRelatedProblem_intervention",
        "product_pharmaceuticalCare_drugRelatedProblem_result",
        "pharmaceuticalCareActivities_drugRelatedProblem",
        "pharmaceuticalCareActivities_drugRelatedProblem_cause",
        "pharmaceuticalCareActivities_drugRelatedProblem_intervention",
        "pharmaceuticalCareActivities_drugRelatedProblem_result",
        "metaDataList_metaData",
        "dispensedForSamePrescription",
        "dispensedWithoutPrescription",
    }
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_TEXTS = ArrayType(_TEXT)

_PROBLEMS = ArrayType(
    _struct_type(
        code=_TEXT, cause=_TEXTS, intervention=_TEXTS, result=_TEXTS, comment=_TEXT
    )
)

COMPOUNDS = ArrayType(
    _struct_type(
        order=IntegerType(),
        substance=_struct_type(substancecode=_TEXT),
        medicinalproduct=_struct_type(intendedProduct=_TEXT),
        quantity=_struct_type(decimal=DoubleType(), unit=_TEXT),
    )
)

_PRODUCT = _struct_type(
    dispensationGUID=_TEXT,
    cnk=_TEXT,
    description=_struct_type(
        productName=_TEXT,
        magistralPreparation=_struct_type(
            galenicForm=_TEXT, text=_TEXT, compound=COMPOUNDS
        ),
    ),
    dispensation=_struct_type(
        numberOfUnits=IntegerType(),
        price=_struct_type(_VALUE=DoubleType(), _currency=_TEXT),
        reimbursed=BooleanType(),
        administrationInstructions=_struct_type(
            text=_TEXT, site=_TEXTS, dayperiod=_TEXTS
        ),
    ),
    pharmaceuticalCare=ArrayType(
        _struct_type(productInformation=_TEXTS, drugRelatedProblem=_PROBLEMS)
    ),
    lotNumber=_TEXT,
)

_PRESCRIBER = _struct_type(
    id=ArrayType(_struct_type(_VALUE=_TEXT, _scheme=_TEXT)),
    type=_TEXTS,
    name=_TEXTS,
    address=ArrayType(_struct_type(street=_TEXT, zip=_TEXT, city=_TEXT)),
    telecom=ArrayType(_struct_type(_VALUE=_TEXT, _kind=_TEXT)),
)

_PATIENT = _struct_type(
    physiology=_struct_type(
        chronicPathologies=_struct_type(disease=_TEXTS, allergy=_TEXTS)
    )
)

_ACTIVITIES = _struct_type(activityType=_TEXT, drugRelatedProblem=_PROBLEMS)

_METADATA = _struct_type(metaData=ArrayType(_struct_type(key=_TEXT, value=_TEXT)))

# Subtrees that have their own table but may be missing from an entire batch.
OPTIONAL_SUBTREES = {
    "hcparty": _PRESCRIBER,
    "metaDataList": _METADATA,
    "pharmaceuticalCareActivities": _ACTIVITIES,
}

# All subtrees that have their own table.
TABLE_SUBTREES = _struct_type(product=_PRODUCT, **OPTIONAL_SUBTREES)

_EVENT = _struct_type(
    id=_TEXT,
    sessionDateTime=_TEXT,
    PharmacyID=_struct_type(nihiiPharmacyNumber=_TEXT),
    **{"max-Patient": _PATIENT},
    dispensedForSamePrescription=ArrayType(
        _struct_type(hcparty=_PRESCRIBER, product=ArrayType(_PRODUCT))
    ),
    dispensedWithoutPrescription=_struct_type(product=ArrayType(_PRODUCT)),
    pharmaceuticalCareActivities=_ACTIVITIES,
    metaDataList=_METADATA,
)

# Schema below the root element, for all message versions. Repeatable elements are always arrays
# and codes are always strings, so parsing does not depend on the other messages in the batch.
MESSAGE = _struct_type(
    unsigned=_struct_type(
        header=_struct_type(
            version=_TEXT,
            messageID=_TEXT,
            messageCreateDate=_TEXT,
            software=_struct_type(vendor=_TEXT, version=_TEXT),
        ),
        eventFolder=_struct_type(events=_struct_type(event=_EVENT)),
    )
)

_IDENTIFYING_ELEMENTS = (
    "messageID",
    "messageCreateDate",
    "event.id",
    "sessionDateTime",
    "nihiiPharmacyNumber",
)


def prune_message_schema(*elements: str, whole: StructType = MESSAGE) -> StructType:
    """Prune the message schema ``whole`` to its identifying elements plus ``elements``.

    Spark does not prune fields inside ``from_xml``, so jobs use this to parse only what they need.
    Each element is a dotted path suffix, such as ``cnk`` or ``hcparty.name``, and is kept with its
    entire subtree.
    """
    unknown = [
        element for element in elements if _prune_type(whole, "", [element]) is None
    ]
    if unknown:
        raise ValueError(f"unknown message elements: {unknown}")
    return _prune_type(whole, "", [*_IDENTIFYING_ELEMENTS, *elements])


def _prune_type(data_type: DataType, path: str, elements: list[str]) -> DataType | None:
    if any(path.endswith(f".{element}") for element in elements):
        return data_type
    if isinstance(data_type, ArrayType):
        element_type = _prune_type(data_type.elementType, path, elements)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(data_type, StructType):
        child_types = {
            field.name: _prune_type(field.dataType, f"{path}.{field.name}", elements)
            for field in data_type
        }
        selected_fields = {
            name: child for name, child in child_types.items() if child is not None
        }
        return _struct_type(**selected_fields) if selected_fields else None
    return None
