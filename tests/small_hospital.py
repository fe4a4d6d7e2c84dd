"""Synthetic dataset of eleven encounters for tests with hand-computed expected results."""

SMALL_HOSPITAL = {
    "specialties": [(1, "Alpha", "A"), (2, "Beta", "B")],
    "departments": [(1, "Ward", 1, 2)],
    "diagnosis_codes": [(1, "I10", "Hypertension")],
    "procedure_codes": [(1, "00100", "Anaesthesia")],
    "patients": [
        (n, "First", f"Last {n}", "1980-01-01", "F", f"M{n}") for n in (1, 2, 3, 4)
    ],
    "providers": [(1, "Al", "Pha", "MD", 1, 1), (2, "Be", "Ta", "MD", 2, 1)],
    "encounters": [
        (1, 1, 1, "Inpatient", "2024-01-01 08:00", "2024-01-05 10:00", 1),
        # Admitted on day 30 after discharge, but more than 720 hours later.
        (2, 1, 2, "Inpatient", "2024-02-04 15:00", "2024-02-06 09:00", 1),
        # Admitted on day 31 after discharge, counting a leap day.
        (3, 1, 1, "Inpatient", "2024-03-08 08:00", "2024-03-09 08:00", 1),
        (4, 2, 1, "Inpatient", "2024-01-10 23:00", "2024-01-11 01:00", 1),
        # Admitted at the exact timestamp of the previous discharge.
        (5, 2, 1, "Inpatient", "2024-01-11 01:00", "2024-01-12 12:00", 1),
        (6, 2, 1, "Inpatient", "2024-01-12 18:00", "2024-01-13 09:00", 1),
        (7, 3, 1, "Inpatient", "2024-01-01 08:00", "2024-01-02 08:00", 1),
        (8, 3, 2, "ER", "2024-01-10 08:00", "2024-01-10 11:00", 1),
        # Not yet discharged, and admitted exactly 720 hours after a discharge.
        (9, 3, 1, "Inpatient", "2024-02-01 08:00", None, 1),
        # Orphan record: the patient does not exist.
        (10, 99, 1, "Outpatient", "2024-01-15 09:00", "2024-01-15 10:00", 1),
        # Reversed dates, so the admission comes after its own discharge.
        (11, 4, 2, "Inpatient", "2024-01-20 08:00", "2024-01-18 08:00", 1),
    ],
    "encounter_diagnoses": [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 2), (4, 2, 1, 1)],
    "encounter_procedures": [
        (1, 1, 1, "2024-01-02"),
        (2, 1, 1, "2024-01-03"),
        (3, 2, 1, None),
    ],
    "billing": [
        (1, 1, "100.00", "80.00", "2024-01-06", "Paid"),
        (2, 1, "50.00", "40.00", "2024-02-10", "Denied"),
        (3, 2, "200.00", None, "2024-02-07", "Pending"),
        (4, 4, "10.00", "-5.00", "2024-01-12", "Paid"),
        (5, 10, "30.00", "25.00", "2024-01-16", "Paid"),
    ],
}


def small_hospital_with(**edits: list[tuple]) -> dict[str, list[tuple]]:
    """Return the tables with the given records upserted by primary key."""
    return {
        name: list({row[0]: row for row in [*rows, *edits.get(name, [])]}.values())
        for name, rows in SMALL_HOSPITAL.items()
    }
