"""Helpers for the national classification of economic activities (CNAE).

An activity code has seven digits. The first two are the division, and divisions are grouped into
lettered sections. Codes are used as is: a code missing its leading zero maps to the wrong
division, so every reader loads them as strings.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.sql import map_values, quoted

OTHER_SECTOR = "Outros"


class Section(NamedTuple):
    """A CNAE section and the inclusive range of its divisions."""

    letter: str
    first: int
    last: int
    name: str

    @property
    def divisions(self) -> list[str]:
        """The two-digit prefixes of the section's activity codes."""
        return [f"{division:02d}" for division in range(self.first, self.last + 1)]


# CNAE sections with their division ranges and display names.
SECTIONS = (
    Section("A", 1, 3, "Agricultura e Pecuária"),
    Section("B", 5, 9, "Indústria Extrativa"),
    Section("C", 10, 33, "Indústria de Transformação"),
    Section("D", 35, 35, "Eletricidade e Gás"),
    Section("E", 36, 39, "Água e Saneamento"),
    Section("F", 41, 43, "Construção"),
    Section("G", 45, 47, "Comércio"),
    Section("H", 49, 53, "Transporte e Armazenagem"),
    Section("I", 55, 56, "Alojamento e Alimentação"),
    Section("J", 58, 63, "Informação e Comunicação"),
    Section("K", 64, 66, "Atividades Financeiras"),
    Section("L", 68, 68, "Atividades Imobiliárias"),
    Section("M", 69, 75, "Atividades Profissionais e Técnicas"),
    Section("N", 77, 82, "Serviços Administrativos"),
    Section("O", 84, 84, "Administração Pública"),
    Section("P", 85, 85, "Educação"),
    Section("Q", 86, 88, "Saúde e Serviços Sociais"),
    Section("R", 90, 93, "Artes e Cultura"),
    Section("S", 94, 96, "Outros Serviços"),
    Section("T", 97, 97, "Serviços Domésticos"),
    Section("U", 99, 99, "Organismos Internacionais"),
)

# Section label overrides for the sector rankings.
_RANKING_LABELS = {
    "M": "Atividades Profissionais",
    "T": OTHER_SECTOR,
    "U": OTHER_SECTOR,
}


def section_letter(code_column: str) -> Column:
    """Return the section letter of an activity code, or null if its division is unmapped."""
    letters = {
        division: section.letter
        for section in SECTIONS
        for division in section.divisions
    }
    return F.expr(map_values(f"substr({quoted(code_column)}, 1, 2)", letters))


def sector_name(section_column: str, sections_of_interest: Iterable[str]) -> Column:
    """Return the name of a section of interest, or ``Outros`` for any other or null section."""
    selected = set(sections_of_interest)
    names = {
        section.letter: section.name
        for section in SECTIONS
        if section.letter in selected
    }
    return F.expr(map_values(quoted(section_column), names, OTHER_SECTOR))


def ranking_label(code_column: str) -> Column:
    """Return the sector ranking label for an activity code."""
    labels = {
        division: _RANKING_LABELS.get(section.letter, section.name)
        for section in SECTIONS
        for division in section.divisions
    }
    return F.expr(
        map_values(f"substr({quoted(code_column)}, 1, 2)", labels, OTHER_SECTOR)
    )


def divisions_of(letters: Iterable[str]) -> list[str]:
    """Return all divisions of the given sections."""
    selected = set(letters)
    return [
        code
        for section in SECTIONS
        if section.letter in selected
        for code in section.divisions
    ]


def activity_codes(*list_columns: str) -> Column:
    """Extract the distinct seven-digit codes from comma-separated lists, in ascending order."""
    joined = f"concat_ws(',', {', '.join(map(quoted, list_columns))})"
    pattern = r"(?:\A|,) *(\d{7}) *(?=,|\z)"
    return F.expr(
        f"sort_array(array_distinct(regexp_extract_all({joined}, r'{pattern}', 1)))"
    )
