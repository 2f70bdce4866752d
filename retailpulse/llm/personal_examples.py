"""Made-up labelled documents from which the personal data model learns.

All persons, places and numbers here are invented: names are drawn from common
first and last names or built from syllables, numbers from digits.  A document
introduces some names with a telling word beside them and mentions them again
without one, so that only the repetition tells a person from a place.
"""

from __future__ import annotations

import random
from string import Formatter

FIRST = ("Anna John Maria Peter Laura Thomas Julia Michael Sofia Daniel Emma Martin Sarah David Lucia Paul Elena Mark Clara "
         "Robert Carmen James Ingrid Jürgen Günther Heike Sabine Jean Pierre Chloé François Élodie Camille José Miguel Lucía "
         "Javier Pilar Mary Linda William Susan Karen Stefan Andrea Luis Juan Marie Claire Hans").split()
LAST = ("Smith Jones Miller Brown Wilson Taylor Clark Walker Schmidt Müller Weber Fischer Wagner Becker Hoffmann Schäfer Martin "
        "Bernard Dubois Durand Moreau Laurent Lefèvre García López Martínez Sánchez Pérez Gómez Fernández Ruiz Torres Young King").split()
SYLLABLES = "ba dor el fin gar hol im jas kel lun mir nov or pel quin ras sel tor ul ven wes yar zan bri cho dre gla ster mond wick".split()

TITLES = "Mr Mrs Ms Dr Dr. Prof. Herr Herrn Frau Monsieur Madame Mme M. señor señora Sr. Sra. Don Doña".split()
PLACING = "in near city river from à ville en ciudad Stadt nach bei company the".split()

#: A telling word stands beside the name, the place or the number.
TELLING = [
    "My name is {person}.", "Dear {person},", "Mr {last} called.", "Mrs {last} has paid.", "Please contact {person} at {phone}.",
    "The letter was signed by {person}.", "I spoke with Dr {last} today.", "Regards, {person}", "This is {person} speaking.",
    "Mein Name ist {person}.", "Herr {last} hat angerufen.", "Sehr geehrte Frau {last},", "Viele Grüße, {person}", "Ich heiße {person}.",
    "Je m'appelle {person}.", "Madame {last} est venue.", "Monsieur {last} a écrit.", "Bonjour {first},", "Mon nom est {person}.",
    "Me llamo {person}.", "La señora {last} llegó.", "El señor {last} llamó.", "Estimado {person},", "Hola {first},",
    "The city of {place} is large.", "We live in {place} now.", "The train from {place} to {place} left.", "Die Stadt {place} ist schön.",
    "Wir wohnen in {place}.", "La ville de {place} est belle.", "La ciudad de {place} es grande.", "The company {place} Inc. makes shoes.",
    "The river {place} is long.", "Le produit {place} est cher.", "Die Firma {place} GmbH baut Autos.", "El equipo {place} ganó.",
    "Call me on {phone}.", "Phone: {phone}", "Tel. {phone}", "Telefon {phone}", "Téléphone : {phone}", "Teléfono {phone}", "Mobile {phone},",
    "My card number is {card}.", "Kreditkarte {card}", "Carte {card}", "Tarjeta {card}", "Paid by card {card}.", "{card} {card}",
    "Order number {number} was sent.", "It costs {number} euros.", "In {year} it rained.", "Seit {year} gilt das.", "Version {number} is out.",
    "The {place} General {place} was founded in {year}.", "Under the {place} Public {place}, version {number}.", "{place} and {place} are towns.",
    "See page {number}.", "Il y a {number} livres.", "El año {year} fue bueno.", "Invoice {number}, item {number}.", "From {year} to {year}.",
] + 8 * ["{words} {title} {last}{stop} {words}.", "{words} {city} {place}{stop} {words}.", "{words} {common}{stop} {words}.", "{title} {person}{stop} {words}."]
#: Nothing beside the name tells what it is.
BARE = [
    "Then {again} was mentioned once more.", "We thought of {again} again.", "Everybody likes {again}.", "Later {again} came up.",
    "Dann war {again} wieder da.", "Alle mögen {again}.", "Puis {again} est revenu.", "On aime {again}.", "Luego {again} volvió.",
    "Todos recuerdan {again}.", "But {again} did not change.", "It was about {again} and nothing else.",
] + 6 * ["{words} {again}{stop} {words}.", "{words} {again} was {words}.", "She said that {again} {words}.", "The {words} of {again} is {words}."]


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices("0123456789", k=n))


def _card(rng: random.Random) -> str:
    """Sixteen digits whose last one makes the Luhn sum right."""
    digits = str(rng.randrange(1, 10)) + _digits(rng, 14)
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::2]) + sum(map(int, digits[1::2]))
    return digits + str(-doubled % 10)


def _phone(rng: random.Random) -> str:
    a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
    return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"0{a} {b}{c}", f"+49 {a} {b}{c}", f"{a}.{b}.{c}"])


def _made_name(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randrange(2, 4))).capitalize()


def _prose(rng: random.Random) -> str:
    """A sentence that names nobody: plain, repeated, shouted, marked up or as table cells."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 12))]
    words[0] = words[0].capitalize()
    style = rng.random()
    if style < 0.08:
        words = rng.choice([words[:1], words[:2], [w.capitalize() for w in words[:2]]]) * rng.randrange(3, 20)
    elif style < 0.16:
        words = [w.upper() + rng.choice(["", "!!"]) for w in words]
    elif style < 0.26:
        words = [w + rng.choice(["", ".", ","]) + rng.choice(["***", "###", "&&&", "%%%", "$$$"]) for w in words]
    elif style < 0.34:
        words = " | ".join(rng.choice([w, w.capitalize(), w + "."]) for w in words).split()
    elif style < 0.45:
        words = [rng.choice([w, w, w.capitalize() + rng.choice(",.")]) for w in words]
    return " ".join(words) + rng.choice([".", ".", "!", "?", ":", ".\n", "\n"])


def made_up_document(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A text and its spans of personal data: (kind, start, end)."""
    people = [(rng.choice(FIRST) if rng.random() < 0.5 else _made_name(rng),
               rng.choice(LAST) if rng.random() < 0.4 else _made_name(rng)) for _ in range(2)]
    places = [_made_name(rng) for _ in range(2)]
    pieces, spans, size, known = [], [], 0, []

    def value(slot: str) -> tuple[str, str | None]:
        first, last = rng.choice(people)
        place = rng.choice(places)
        if slot == "again":
            return rng.choice(known)
        common = f"{rng.choice(FIRST)} {last}"
        made = {"title": (rng.choice(TITLES), None), "city": (rng.choice(PLACING), None), "stop": (rng.choice(["", "", ".", ","]), None), "common": (common, "person"),
                "words": (" ".join(_made_name(rng).lower() for _ in range(rng.randrange(1, 5))), None), "person": (f"{first} {last}", "person"), "first": (first, "person"), "last": (last, "person"), "place": (place, None),
                "phone": (_phone(rng), "phone"), "card": (_card(rng), "card"), "year": (str(rng.randrange(1900, 2030)), None),
                "number": (_digits(rng, rng.randrange(1, 9)), None)}[slot]
        if slot in ("person", "common", "first", "last", "place"):
            known.extend((word, made[1]) for word in made[0].split())
        return made

    for _ in range(rng.randrange(4, 20)):
        frame = rng.choice(BARE if known and rng.random() < 0.45 else TELLING) if rng.random() < 0.5 else _prose(rng)
        for literal, slot, _, _ in Formatter().parse(frame):
            pieces.append(literal)
            size += len(literal)
            if slot:
                text, kind = value(slot)
                if kind:
                    spans.append((kind, size, size + len(text)))
                pieces.append(text)
                size += len(text)
        pieces.append(rng.choice(" \n") if rng.random() < 0.3 else " ")
        size += 1
    return "".join(pieces), spans


def made_up_documents(count: int, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    rng = random.Random(seed)
    return [made_up_document(rng) for _ in range(count)]
