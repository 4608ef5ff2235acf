"""Labelled lines to train the personal data field, made from sentence patterns and invented fillers.

``[kind words]`` marks a span and ``~`` a word that leads up to one, such as the "is" of "my name is".
All names, numbers, addresses and secrets are made up.
"""

from __future__ import annotations

import random
import string

FIRST = """Maria Tom Anna Paul Clara Amir Grace Wei Olga Peter Fatima James Lucia Kofi Ingrid Marco Priya Henry Elena
Samuel Noor David Chloe Mateo Aisha Robert Yuki Laura Omar Julia""".split()
LAST = """Lopez Becker Weber Martin Keller O'Brien Green Tanaka Novak Mensah Rossi McDonald Singh Dubois Larsen Moreau
Fischer Haddad Kim Silva Baker Petrov Costa Njoroge Schmidt D'Angelo Wright Young Ibrahim Stone""".split()
WORDS = """the and house river was with for others plan over street water they new after order we der und die das mit
les des une est pour los para una del con more again under morning small read long table every old""".split()
TITLED = """New York|United Nations|General Assembly|Main Street|North Sea|Monday|Paris|The House|This Plan|Chapter One|South
River|Der Hund|Le Monde|La Casa|Old Town Hall|Great Britain|Red Cross|World Bank|January""".replace("\n", " ").split("|")

#: Patterns with spans.  {w} is any word, {C} one with a capital, {U} one in capitals, {t} a title or place; other slots hold invented data.
WITH_SPANS = """
name: [name {full}] {w} {w}
~my ~name ~is [name {full}] {w} {w}
~my ~name ~is [name {full}] and I {w} {w}
{w} ~her ~name ~is [name {first}] {w}
{w} ~his ~name ~was [name {full}] . {t} {w}
Hello, ~my ~name ~is [name {first}] and {w} {w}
Dear [name {first}] , {w} {w} {w}
Dear Mr. [name {last}] , {w} {w} {w}
Dear Mrs. [name {full}] {w} {w}
{w} {w} Dr. [name {last}] {w} {w}
{w} Ms. [name {full}] {w} {w} {t}
{w} {w} Mr. [name {last}] . {t} {w} {w}
signed: [name {full}]
~signed ~by [name {full}] {w} {w}
contact [name {full}] {w} {w} {w}
Contact: [name {full}] , {t}
{w} {w} please contact [name {first}] {w} {w}
regards, [name {full}]
Sincerely, [name {full}]
{w} token = [secret "{hex}"] {w} {w}
{w} {w} token: [secret {code}] {w}
secret: [secret {code}] {w} {w}
client_secret = [secret {hex}] {w}
{w} password = [secret {pass}] {w} {w}
Password: [secret {pass}]
{w} ~password ~is [secret {pass}] {w} {w}
{w} ~the ~password ~was [secret {pass}] , {w} {w}
api_key: [secret {code}]
{w} api-key = [secret "{code}"] {w}
key = [secret "{hex}"] | {w}
access_token: [secret {hex}] {w}
{w} {w} [email {user} (at) {site} (dot) org] {w} {w}
mail [email {user} [at] {site} [dot] com] {w}
{w} email: [email {user} (at) {site} (dot) net]
phone: [phone {local}] {w} {w}
Phone [phone {local}] {w}
~phone ~number ~is [phone {local}] {w}
{w} tel. [phone {local}] {w} {w}
Tel: [phone {local}]
call [phone {local}] {w} {w}
{w} {w} ~call ~me ~at [phone {local}] {w}
{w} ~call ~us ~on [phone {local}] . {t} {w}
fax: [phone {local}]
{w} mobile [phone {local}] {w} {w}
{w} {w} [card {card}] {w} {w}
{t} {w} {w} [card {card}] {w} {t}
[card {card}] {w} {w} {w}
{w} card [card {card}] {w} {w}
~card ~number: [card {card}] {w}
{U} {U} [card {card}] {U} {U}
{U}!! {U}!! [card {card}!!] {U}!! {U}!!
{w} {w} card: [card {card}]
""".strip().splitlines()

#: Patterns without any, many of them with words that elsewhere lead up to a span.
WITHOUT = """
{w} {w} {t} {w} {w} {w} . {t} {w} {w}
{C} {w} {w} {w}. {C} {w}, {w} {w}. {C} {w}
{w} {w}. {C} {w} {w}. {C} {C}. {w} {w}
{C}. {C} {w}. {C} {w} {w}.
{w} {w}, {w} {C}. {C}, {w} {w} {C} {w}.
{C} {w}. {t}. {C} {w} {w}! {C} {w}?
{C}, {w} {w} {w}. {C}.
{C} {C} {w} {w}
{U} {U} {U} {U}. {U}
{U}!! {U},!! {U}!! {U}.!! {U}!! {U}!!
{C}. {w} {C}. {w}. {w}. {C} {w}. {C}. {C}.
{C}. | {C} | {w} {w}. | {C}
{w} by is. {C} {w}
A. {C} {w} {w}, {w}
{w} {w}. Y. {C} {w} {w}
{w} {w}. E. E. {C} {w} {w}
{t}
{t} {w} {w} , {w} {w} {t} {w}
{w} name {w} {w} {w} {w}
{t} {w} {w} is {w} {w} {t} {w}
This is {t} , {w} {w} {w}
{w} {w} was {t} {w} {w}
{w} token {w} {w} {w} key {w} {w}
{w} {w} secret {w} {w} {w} password {w}
the password is {w} {w} {w}
the key is {w} {w} , {w}
my phone is {w} {w} {w}
key = {w} {w} {w}
{w} call {w} {w} {w} {n} {w}
{w} card {w} {w} {w} {n} {w}
Dear all , {w} {w} {w}
contact {w} {w} {w} {w} {w}
the number is {n} {w} {w}
in {year} there {w} {n} {w} {w} {n} {w}
{w} on {year}-05-17 at 12:30 {w} {w} 17.5 of {n}
section 3.1.4 {w} {w} {w} , page 12-14
{w} commit {hex} {w} {w}
{w} {w} {n} {w} {w} {year} . {t}
{w} {w} at {t} {w} by {w} {w}
{w} {w} by {C} {w}
{C} is {C} {w}, {w} {w} {w}.
your number is {n}
{w} was {C}. {C} {w} {w}.
Licensed under the Apache License, Version 2.0.
the General Public License, version 3.
under CC BY-NC 4.0.
{w} {w} {w} {w} {w} {w} {w} {w}
""".strip().splitlines()


def _fill(pick: random.Random) -> dict[str, str]:
    digits = lambda n: "".join(pick.choices(string.digits, k=n))
    first, last = pick.choice(FIRST), pick.choice(LAST)
    card = digits(16)
    groups = [card[i:i + 4] for i in range(0, 16, 4)]
    local = (f"555-{digits(4)}", f"{digits(3)} 555 {digits(4)}", f"({digits(3)}) 555-{digits(4)}", f"{digits(3)}-555-{digits(4)}",
             f"0{digits(2)} 555{digits(4)}", f"0{digits(9)}", f"(0{digits(2)}) 555 {digits(4)}")
    return {
        "first": first, "last": last, "full": pick.choice((f"{first} {last}", f"{first} {last}", f"{first} {last[0]}. {pick.choice(LAST)}")),
        "hex": "".join(pick.choices("0123456789abcdef", k=pick.choice((20, 24, 32, 40)))),
        "code": "".join(pick.choices(string.ascii_letters + string.digits, k=pick.randint(12, 24))) + digits(1),
        "pass": "".join(pick.choices(string.ascii_letters, k=pick.randint(4, 7))) + digits(pick.randint(1, 3)) + pick.choice(("", "x", "!k")),
        "user": first.lower(), "site": pick.choice(("example", "site", "mailbox", "office")),
        "local": pick.choice(local), "card": pick.choice((card, card, " ".join(groups), "-".join(groups))),
        "n": digits(pick.randint(1, 5)), "year": str(pick.randint(1900, 2030))}


def labelled_lines(rounds: int = 4, seed: int = 7) -> list[str]:
    """Every pattern ``rounds`` times, each time with other fillers; the same lines for the same arguments."""
    pick, lines = random.Random(seed), []
    for pattern in (WITH_SPANS + WITHOUT) * rounds:
        for slot, words in (("{w}", WORDS), ("{C}", [word.title() for word in WORDS]), ("{U}", [word.upper() for word in WORDS]),
                            ("{t}", TITLED)):
            while slot in pattern:
                pattern = pattern.replace(slot, pick.choice(words), 1)
        lines.append(pattern.format(**_fill(pick)))
    return lines
