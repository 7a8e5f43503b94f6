"""Given names and titles for detecting person names, and syllables for generating surrogate names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"
FEMALE_SURNAME = "female_surname"

# Honorifics, keyed by the kind assigned to an unknown given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Srta Señora Smt госпожа κυρία श्रीमती",
    MALE: "Mr Sir Herr Herrn Monsieur Sr Señor Shri господин κύριος श्री",
    SURNAME: "Dr Prof",
}


@dataclass(frozen=True)
class ScriptLexicon:
    """Space-separated names and syllables for one script. A generated name is a stem, optional infixes and a suffix."""

    letters: str
    given: Mapping[str, str]
    stems: str
    links: str
    endings: Mapping[str, str]


# Common given names that are not also everyday words. The first lexicon is the fallback for unlisted scripts.
SCRIPT_LEXICONS = (
    ScriptLexicon(
        letters=r"\p{IsLatin}",
        given={
            FEMALE: (
                "Alice Anjali Anna Barbara Camille Carmen Claudia Deepika Elizabeth Emily Emma Fatima Isabel Jane "
                "Jennifer Jessica Julia Karen Kavita Lakshmi Laura Linda Lucía Margaret Maria María Marie Mary Monika "
                "Nathalie Olivia Patricia Pooja Priya Sabine Sarah Sofia Sophie Sunita Susan"
            ),
            MALE: (
                "Ahmed Amit Andreas Andrew Antonio Arjun Carlos Charles Daniel David François George Jacques James "
                "Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Philippe "
                "Pierre Rahul Rajesh Richard Robert Sanjay Stefan Suresh Thomas Vikram William"
            ),
        },
        stems="Al Bel Cor Dar Ed Fel Gal Hel Il Jor Kal Lor Mar Nor Or Per Ros Sel Tal Val Wil Zel",
        links="ad an el er ev il im in ol or",
        endings={
            FEMALE: "a ana ella ette ia ina issa ora",
            MALE: "ert ius mund o on ric us win",
            SURNAME: "ard berg ez ford kar ley mann son ton wal",
        },
    ),
    ScriptLexicon(
        letters=r"\p{IsCyrillic}",
        given={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        stems="Бел Бор Вал Гор Дар Зор Кал Лад Мил Рад Свет Яр",
        links="ан ел ен ил им ол ор ут",
        endings={
            FEMALE: "ана ина омира ослава",
            MALE: "ан ий омир ослав",
            SURNAME: "ев ин ов ский",
            FEMALE_SURNAME: "ева ова ская",
        },
    ),
    ScriptLexicon(
        letters=r"\p{IsGreek}",
        given={
            FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
        },
        stems="Αλ Βασ Γαλ Δαμ Θεμ Καλ Λαμ Μελ Παν Σταμ",
        links="αν ελ ετ ιμ ολ ορ",
        endings={
            FEMALE: "ία ίκη ίνα ούλα",
            MALE: "έας ίας ίνος ίων",
            SURNAME: "άκης ίδης όπουλος",
            FEMALE_SURNAME: "άκη ίδου οπούλου",
        },
    ),
    ScriptLexicon(
        letters=r"\p{IsDevanagari}",
        given={
            FEMALE: "अंजलि दीपिका नेहा प्रिया मीना सुनीता",
            MALE: "अमित अर्जुन राजेश राहुल संजय सुरेश",
        },
        stems="अम कम गज चंद जय धन नव रम विन सुम",
        links="न म य र ल व",
        endings={
            FEMALE: "ाली िका िता िनी",
            MALE: "राज ित ेंद्र ेश",
            SURNAME: "कर वाल ानी ोरिया",
        },
    ),
)

# Suffixes that identify a feminine surname in Cyrillic and Greek.
FEMALE_SURNAME_ENDING = "(?:[ая]|ου|[ηή])$"


def given_names(kind: str) -> list[str]:
    """Return the known given names for one gender across all scripts."""
    return [name for lexicon in SCRIPT_LEXICONS for name in lexicon.given[kind].split()]
