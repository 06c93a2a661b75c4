from billsieve.cli import main

main()
