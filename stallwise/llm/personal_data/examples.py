"""Synthetic annotated texts for training the default CRF. They contain no real personal data.

The CRF uses only shape, cue and repetition features, so template values can be random strings.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from stallwise.llm.personal_data.patterns import Span, find_pattern_spans

# Each scenario has templates that introduce a value and follow-ups that mention it again. A
# placeholder such as {surname:person} gives the name of the value and, optionally, its label.
SCENARIO_TEMPLATES = (
    (
        (
            "We met Dr. {surname:person} today.",
            "Bitte Frau {full_name:person} fragen.",
            "Dear {full_name:person}, thank you.",
            "Hello, my name is {surname:person}.",
            "Mr {full_name:person} is away.",
            "Please ask Mrs. {surname:person}.",
        ),
        (
            "{surname:person} agreed at once.",
            "It was {surname:person} who wrote back.",
            "The form says {capitals:person} at the top.",
            "Later {surname:person} left.",
            "We owe it to {full_name:person} alone.",
        ),
    ),
    (
        ("The office is in {surname}.", "They moved to {full_name} in spring."),
        (
            "{surname} is a quiet town.",
            "The sign reads {capitals}.",
            "Then {surname} grew.",
        ),
    ),
    (
        (
            "Reach us on {international:phone}.",
            "Phone: {national:phone}",
            "Call {local:phone}.",
        ),
        ("Within the city, dial {local:phone}.", "So {national:phone} should work."),
    ),
    (
        ("The card number is {grouped:card}.", "Paid by Visa {long_number:card}."),
        ("We charged {long_number:card} twice.", "Please block {grouped:card}."),
    ),
    (
        ("The request came from {ip:ip}.",),
        ("Its host is called {dashed_ip:ip} there.", "We blocked {ip:ip}."),
    ),
    (
        ("Write to {email:email}.",),
        ("On the intranet it is {mailbox:email} instead.",),
    ),
    (
        (
            'token = "{code:secret}"',
            "The password is {code:secret}.",
            "Use {key:secret} there.",
        ),
        (),
    ),
    (
        ("api_key={code:secret}",),
        ("Someone pasted {code:secret} into the chat.",),
    ),
    (
        (
            "Order {long_number} has shipped.",
            "See commit {code}.",
            "The part is {national}.",
            "Install {mailbox} first.",
            "The secret Garden is open.",
            "Please call Support.",
        ),
        (
            "We track it as {long_number}.",
            "That was fixed in {code}.",
            "Item {local} is sold out.",
        ),
    ),
)

# Pattern symbols: 9 is a digit, a is a lowercase letter, A an uppercase letter and f a hex digit.
ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "f": "0123456789abcdef",
}


def generate_annotated_examples(
    count: int = 400, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their ground-truth spans. Each shuffles sentences from three scenarios."""
    rng = random.Random(seed)
    for _ in range(count):
        sentences = []
        for intro_templates, follow_up_templates in rng.choices(
            SCENARIO_TEMPLATES, k=3
        ):
            values = _generate_fake_values(rng)
            follow_ups = (
                rng.choices(follow_up_templates, k=rng.randrange(5))
                if follow_up_templates
                else []
            )
            sentences += [
                (template, values)
                for template in (rng.choice(intro_templates), *follow_ups)
            ]
        rng.shuffle(sentences)
        text, spans = "", []
        for template, values in sentences:
            for literal_text, placeholder, label, _ in string.Formatter().parse(
                f"{template}\n"
            ):
                text += literal_text
                if label:
                    spans.append(
                        Span(label, len(text), len(text) + len(values[placeholder]))
                    )
                text += values.get(placeholder, "")
        yield text, spans + find_pattern_spans(text)


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def fill_pattern(pattern: str) -> str:
        return re.sub("[9aAf]", lambda match: rng.choice(ALPHABETS[match[0]]), pattern)

    surname = fill_pattern("Aaaaaa")
    national_number = fill_pattern("999-555-9999")
    username = fill_pattern("aaaaaa")
    card_number = fill_pattern("9999 9999 9999 9999")
    ip = fill_pattern("199.19.199.19")
    return {
        "surname": surname,
        "full_name": f"{fill_pattern('Aaaaa')} {surname}",
        "capitals": surname.upper(),
        "international": f"+1 {national_number}",
        "national": national_number,
        "local": national_number[4:],
        "grouped": card_number,
        "long_number": card_number.replace(" ", ""),
        "ip": ip,
        "dashed_ip": ip.replace(".", "-"),
        "email": f"{username}@example.org",
        "mailbox": f"{username}@{fill_pattern('aaaa')}",
        "code": fill_pattern("aa9" + "f" * rng.randrange(5, 38)),
        "key": "AKIA" + fill_pattern("A9" * 8),
    }
