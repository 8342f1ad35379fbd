from ledgermark.cli import main

main()
