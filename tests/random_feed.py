"""Generate a random synthetic feed from an XSD, covering equivalent XML serializations.

Values come from small pools to force key collisions, and some messages are deliberately corrupted.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, quoteattr

from tests.brute_force.feed import XS
from tests.builders import envelope

# Candidate values, looked up by field name with a fallback to the XSD type.
_FIELD_VALUES = {
    "version": ["2.0.1", "2.0.5", "2.0.6", "2.0.10", "3"],
    "messageID": [f"{number:03}" for number in range(150)],
    "dispensationGUID": [
        f"{letter}{number}" for letter in "gG" for number in range(150)
    ],
    "id": ["1", "01", "S"],
    "key": ["channel", "till", "note", "Note"],
    "scheme": ["national", "local"],
    "substancecode": ["1", "01", "a", "b", "c", "d"],
    "Code": [
        "007",
        "7",
        "null",
        "NaN",
        "true",
        "a  b",
        "a\nb",
        "<&>",
        "é",
        "\xa0x",
        "\uff5e",
        "💊",
    ],
    "ProductCode": ["0000001", "0012345", "9999999"],
    "PharmacyNumber": ["00000001", "10000002", "10000003"],
    "Day": ["2024-02-19", "2024-02-29", "2023-12-31"],
    "Moment": [
        "2024-02-19T23:59:59.9Z",
        "2024-03-31T02:30:00",
        "2024-02-18T00:00:00-11:00",
    ],
    "Count": ["1", "2", "+3", "0010", "9999"],
    "Amount": ["0.001", ".5", "2.50", "+100", "999999.", "0012.125"],
    "Money": ["0", "-0.0", "0.10", ".1", "12.", "999999"],
    "xsd:boolean": ["true", "false", "1", "0"],
    "xsd:string": [
        "",
        " ",
        "null",
        "0",
        "a|b=c",
        "two\n lines",
        "<!-- text -->",
        "ns3:x",
    ],
}
_PADDING = ["", "", "", " ", "\n\t", "\r\n"]
_CORRUPTION_RATE = 0.001


def envelopes(xsd_text: str, count: int, seed: int = 0) -> list[dict]:
    rng = Random(seed)
    generator = _RandomMessageGenerator(xsd_text, rng)
    return [
        envelope(
            number,
            generator.message(),
            (datetime(2024, 2, 19) + timedelta(hours=rng.randrange(120))).isoformat(),
            operation=rng.choice(["create", "update", "UPDATE", " delete", "", None]),
            patient=rng.choice(["p", "P", "1", "", None]),
            patient_birth_year=rng.choice(["1", "1970", None]),
            patient_sex=rng.choice(["F", "", None]),
            patient_zip=rng.choice(["1", "1970", None]),
        )
        for number in rng.sample(range(10 * count), count)
    ]


class _RandomMessageGenerator:
    def __init__(self, xsd_text: str, rng: Random):
        schema = ElementTree.fromstring(xsd_text)
        self.root = schema.find(f"{XS}element")
        self.draw = rng
        self.types = {
            complex_type.get("name"): complex_type
            for complex_type in schema.findall(f"{XS}complexType")
        }

    def message(self) -> str:
        prolog = self.draw.choice(["", '<?xml version="1.0" encoding="ISO-8859-1"?>\n'])
        self.remarks = self.draw.choice(
            [[""], [""], ["", "<!-- <id>1</id> -->", "<?note a?>"]]
        )
        return prolog + self._element(self.root, ' xmlns:ext="urn:test"')

    def _element(self, declaration: Element, attributes: str = "") -> str:
        name = declaration.get("name")
        type_name = declaration.get("type")
        complex_type = self.types.get(type_name)
        if complex_type is None:
            content = self._text(name, type_name)
        else:
            attributes += self._attributes(complex_type)
            extension = complex_type.find(f".//{XS}extension")
            has_text = extension is not None
            content = (
                self._text(name, extension.get("base"))
                if has_text
                else self._children(complex_type)
            )
        tag = self.draw.choice([name, name, f"ns2:{name}"])
        if not content and self.draw.random() < 0.5:
            return f"<{tag}{attributes}/>"
        return f"<{tag}{attributes}>{content}</{tag}>"

    def _attributes(self, complex_type: Element) -> str:
        names = [
            attribute.get("name") for attribute in complex_type.iter(f"{XS}attribute")
        ]
        names += ["ext:scheme" for _ in complex_type.iter(f"{XS}anyAttribute")]
        sampled_names = [name for name in names if self.draw.random() < 0.6]
        return "".join(
            f" {name}={quoteattr(self._value(name, 'Code'))}" for name in sampled_names
        )

    def _children(self, complex_type: Element) -> str:
        children = []
        for particle in complex_type.find(f"{XS}sequence"):
            max_occurs = 3 if particle.get("maxOccurs") else 1
            count = self.draw.randint(int(particle.get("minOccurs", "1")), max_occurs)
            if self.draw.random() < _CORRUPTION_RATE:
                count = self.draw.choice([0, 2])
            choices = list(particle.iter(f"{XS}element"))
            children += [self._element(self.draw.choice(choices)) for _ in range(count)]
        separator = self.draw.choice(_PADDING) + self.draw.choice(self.remarks)
        return separator.join(["", *children, ""])

    def _value(self, name: str, type_name: str) -> str:
        value = self.draw.choice(_FIELD_VALUES.get(name) or _FIELD_VALUES[type_name])
        if self.draw.random() < _CORRUPTION_RATE:
            value = self.draw.choice(["", "1,5", "1e3", "-1", "True", "x" * 81])
        return self.draw.choice(_PADDING) + value + self.draw.choice(_PADDING)

    def _text(self, name: str, type_name: str) -> str:
        value = self._value(name, type_name)
        split_index = self.draw.randint(0, len(value))
        return self.draw.choice(self.remarks).join(
            map(self._spelled, (value[:split_index], value[split_index:]))
        )

    def _spelled(self, text: str) -> str:
        char_refs = "".join(f"&#{ord(character)};" for character in text)
        return self.draw.choice([*[escape(text)] * 6, char_refs, f"<![CDATA[{text}]]>"])
