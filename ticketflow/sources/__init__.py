"""Readers for the stored tables and for raw landed files."""

from ticketflow.sources.landing import (
    AUTOMOBILE_FILES,
    PEOPLE_FILES,
    TICKET_FILES,
    file_kind,
    first_deliveries,
    quarantine_bad_records,
    read_automobiles_xml,
    read_people_csv,
    read_tickets_json,
)
from ticketflow.sources.files import (
    load_folder,
    read_automobile_files,
    read_people_files,
    read_ticket_files,
)
from ticketflow.sources.tables import TicketTables, load_table, load_tables

__all__ = [
    "AUTOMOBILE_FILES",
    "PEOPLE_FILES",
    "TICKET_FILES",
    "TicketTables",
    "load_folder",
    "read_automobile_files",
    "read_people_files",
    "read_ticket_files",
    "file_kind",
    "first_deliveries",
    "load_table",
    "load_tables",
    "quarantine_bad_records",
    "read_automobiles_xml",
    "read_people_csv",
    "read_tickets_json",
]
