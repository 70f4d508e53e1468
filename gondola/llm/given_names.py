"""Common given names by script and gender, used to detect the start of a person's name and to pick surrogates."""

from __future__ import annotations

GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Barbara Beatriz Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima
        Fernanda Gabriela Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Mary
        Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Antonio Bob Carlos Charles Daniel David Diego Francisco François George Hiroshi
        Jacques James Javier João John José Joseph Juan Klaus Luis Marco Michael Miguel Paul Pedro Peter Pierre
        Rafael Rahul Richard Robert Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Maps each lowercase name to all names of the same script and gender.
NAME_GROUP_BY_NAME = {
    name: names
    for names in (text.lower().split() for text in GIVEN_NAMES.values())
    for name in names
}
